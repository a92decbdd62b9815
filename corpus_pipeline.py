"""Turn raw documents into token ids for training.

Each stage takes the documents that the one before it kept, as a Parquet table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.language_id import UNKNOWN, predict_languages, train_languages
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.piece_codec import encode_documents
from fleetlens.llm.queries import documents, tokenizer_file
from fleetlens.llm.saved import shared_folder
from fleetlens.llm.secret_scan import find_secrets, redact
from fleetlens.llm.simhash import near_duplicate_groups


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and name it where it is missing.

    These are null, empty and letterless texts. The model learns from the documents
    whose language is given; where none is, nothing can be told and nothing is dropped
    but texts without letters.
    """
    model = train_languages(docs, "text", "lang")
    found = docs.select(F.struct(*docs.columns).alias("doc"), predict_languages(docs, model).alias("p"))
    recognised = F.col("p.lang") != UNKNOWN if model.languages else F.col("doc.text").rlike(r"\p{L}")
    lang = F.coalesce("doc.lang", F.when(F.col("p.lang") != UNKNOWN, F.col("p.lang")))
    return found.where(recognised).select(*[lang.alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Rows that repeat an id under other texts are documents of their own; of rows that
    repeat id and text, one stays. Rows without an id can't be told apart and stay.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = docs.where("doc_id is not null").select("doc_id", "text", key.alias("key"))
    groups = near_duplicate_groups(keyed, "key").select("key", "component_id").distinct()
    first = keyed.select("doc_id", "key").join(groups, "key").groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    # As one struct, the columns of the documents can't clash with those of the groups.
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("of"), key.alias("of_key"))
    kept = packed.join(first, (F.col("of") == F.col("first.doc_id")) & (F.col("of_key") == F.col("first.key")), "left_semi")
    return kept.select("doc.*").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark. No document goes."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = find_secrets(docs.select("doc_id", "text", F.struct(*others).alias("others")))
    n_chars = F.when(F.size("secrets") > 0, F.length("new_text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("others.n_chars"))
    values = {"doc_id": F.col("doc_id"), "text": F.col("new_text"), "n_chars": n_chars}
    marked = found.withColumn("new_text", redact("text", "secrets"))
    return marked.select(*[values.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights.

    A document that is taken twice gives two rows. Rows that repeat an id share its draw.
    """
    copies = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    taken = docs.select(F.struct(*docs.columns).alias("doc")).join(copies, F.col("doc.doc_id").eqNullSafe(F.col("id")))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of each document's text."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of ``sf_dir``. What a stage keeps is written below the
    shared folder; the table before it goes as soon as it has been read."""
    docs, folder, before = documents(spark, sf_dir), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}", None
    for n, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if n == len(STAGES) - 1:
            return docs
        docs.write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
        if before:
            path = spark._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        before = f"{folder}/{n}"
    return docs
