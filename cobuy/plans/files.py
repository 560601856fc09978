"""The two file-to-file jobs: order enrichment and recommendation over text feeds.

Each job reads every text file below an input folder, stages the parsed
lines once as Parquet in a scratch folder (so the text is scanned once and
each output reads only the columns it needs), quarantines malformed lines
with their file and offset, and writes key-sorted text part files. An
existing output folder is an error, raised before any work is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.operators.scoring import recommend
from cobuy.plans.recommender import format_recommendations
from cobuy.session import scratch_path
from cobuy.sources.feeds import enrich_order_records, orphan_order_records, parse_ratings, split_records, tokenize
from cobuy.sources.text_lines import read_text_lines
from cobuy.sources.text_sink import write_order_details, write_recommendations


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _refuse_existing(spark: SparkSession, *paths: str) -> None:
    for p in paths:
        if path_exists(spark, p):
            raise FileExistsError(f"output folder already exists: {p}")


def enrich_order_files(spark: SparkSession, input_dir: str, output_dir: str, malformed_dir: str | None = None,
                       orphans_dir: str | None = None, scratch_dir: str | None = None) -> DataFrame:
    """Mixed product and order lines in, ``id date pid name price num`` lines out, by product id.

    Malformed lines (3 or 4 tokens with a non-numeric key) go to
    ``malformed_dir`` and valid order lines without a product line to
    ``orphans_dir``, both as Parquet with file and offset; they default to
    siblings of ``output_dir``. Returns the enriched rows.
    """
    malformed_dir = malformed_dir or output_dir.rstrip("/") + "_malformed"
    orphans_dir = orphans_dir or output_dir.rstrip("/") + "_orphans"
    _refuse_existing(spark, output_dir, malformed_dir, orphans_dir)
    stage = scratch_dir or scratch_path(spark, "shop-records")
    records = split_records(tokenize(read_text_lines(spark, input_dir)),
                            keep=("file_name", "byte_offset", "value", "n_tokens"))
    records.write.mode("errorifexists").parquet(stage)
    staged = spark.read.parquet(stage)
    staged.where("malformed").select("file_name", "byte_offset", "value", "n_tokens") \
        .write.mode("errorifexists").parquet(malformed_dir)
    orphan_order_records(staged).write.mode("errorifexists").parquet(orphans_dir)
    write_order_details(enrich_order_records(staged), output_dir)
    return enrich_order_records(staged)


def recommend_rating_files(spark: SparkSession, input_dir: str, output_dir: str, scratch_dir: str,
                           malformed_dir: str | None = None, n: int = 10) -> DataFrame:
    """Rating lines in, ``user<TAB>item:score ...`` lines out, ascending by user.

    Per (user, item) the greatest parsed rating survives. Parsed lines,
    current ratings and the formatted result are staged below
    ``scratch_dir``; malformed lines go to ``malformed_dir`` (default: a
    sibling of ``output_dir``). Returns (user_id, items).
    """
    malformed_dir = malformed_dir or output_dir.rstrip("/") + "_malformed"
    _refuse_existing(spark, output_dir, malformed_dir)
    base = scratch_dir.rstrip("/")
    parse_ratings(read_text_lines(spark, input_dir)).write.mode("errorifexists").parquet(f"{base}/parsed")
    parsed = spark.read.parquet(f"{base}/parsed")
    parsed.where(~F.col("parsed")).select("file_name", "byte_offset", "value") \
        .write.mode("errorifexists").parquet(malformed_dir)
    (parsed.where("parsed").groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))
     .write.mode("errorifexists").parquet(f"{base}/current"))
    current = spark.read.parquet(f"{base}/current")
    format_recommendations(recommend(current, n=n)).write.mode("errorifexists").parquet(f"{base}/formatted")
    formatted = spark.read.parquet(f"{base}/formatted")
    write_recommendations(formatted, output_dir)
    return formatted
