"""A training corpus from raw documents, in five stages.

Each stage takes the Spark session, the documents that the stage before it
kept, and the folder of the source tables.  ``run`` writes every stage's rows as
Parquet into the cluster's shared folder and reads them back, so that a lost
executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.byte_bpe import encode_texts
from tallyline.llm.personal_data import find_personal_data, mask_spans
from tallyline.llm.quality_classifier import THRESHOLD, score_quality, train_quality_classifier
from tallyline.llm.simhash import near_duplicates
from tallyline.llm.source_mix import mix_sources
from tallyline.session import scratch_path
from tallyline.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model, keep=COLUMNS).where(F.col("score") >= THRESHOLD).select(COLUMNS)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with a key ``row`` of their own, as ids can be missing or repeated.

    They are stored, so that a key always means the same row.
    """
    path = scratch_path(spark, "keyed")
    docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")).write.parquet(path)
    return spark.read.parquet(path)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that of the smallest id."""
    keyed = with_row_keys(spark, docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = near_duplicates(keyed.select(order.alias("key"), "text"), id_col="key")
    first = groups.select("component_id.row").distinct()
    return keyed.join(first, "row", "left_semi").select(COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    found = find_personal_data(docs.select(COLUMNS))
    masked = found.withColumn("text", mask_spans(F.col("text"), F.col("spans")))
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint")).select(COLUMNS)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target words."""
    keyed = with_row_keys(spark, docs)
    copies = mix_sources(keyed, id_col="row").where("copies > 0").select("row", "copies")
    return keyed.join(copies, "row").select(*COLUMNS, F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, checked by decoding them again."""
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    encoded = encode_texts(docs.withColumn("digest", digest), keep=["doc_id", "lang", "source", "digest"],
                           decoded=True)
    exact = F.sha2("decoded", 256) == F.col("digest")
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"),
                          "ids", exact.alias("decodes_exactly"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("PII", mask_personal_data),
    ("mixing sources to target weights", mix_to_target_weights),
    ("byte-level BPE encoding and decoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
