"""Each operator on the tables of one folder: query(spark, sf_dir) -> DataFrame.

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.alignment import align_tokenizers
from fleetlens.llm.importance import importance_draw
from fleetlens.llm.language_id import predict_languages, train_languages
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.notices import find_notices
from fleetlens.llm.passages import remove_repeated_passages
from fleetlens.llm.piece_codec import encode_documents
from fleetlens.llm.secret_scan import RULES, find_secrets, written
from fleetlens.llm.sharding import place_on_shards
from fleetlens.llm.simhash import near_duplicate_groups
from fleetlens.llm.token_counts import count_tokens
from fleetlens.llm.vector_dedup import near_duplicate_vectors
from fleetlens.llm.vector_search import nearest_neighbours

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/embeddings.parquet")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of each document: counts of the three base kinds, a digest of their places, and all places."""
    found = find_secrets(documents(spark, sf_dir).select("doc_id", "text"))
    base = [r.kind for r in RULES[:3]]

    def of(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(kinds))

    counts = [F.size(of([k])).cast("long").alias(f"n_{k}") for k in base]
    digest = F.sha2(written(of(base)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups among the embeddings of each label."""
    return near_duplicate_vectors(embeddings(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of each document. A quarter of the ids is held out from learning."""
    docs = documents(spark, sf_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = train_languages(docs.where(~held_out), "text", "lang")
    predicted = docs.select("doc_id", held_out.alias("held_out"), predict_languages(docs, model).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, with merge-dropout."""
    return encode_documents(documents(spark, sf_dir), tokenizer_file("piece_bpe_32k.model"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document enters a mix in which sources weigh 5, 2 and 1 in turn."""
    return mix_sources(documents(spark, sf_dir))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the shard that holds them."""
    return place_on_shards(documents(spark, sf_dir), SHARDS)


def unrepeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    kept = remove_repeated_passages(documents(spark, sf_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one."""
    return nearest_neighbours(embeddings(spark, sf_dir), F.col("vec_id") % 20 == 0)


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups among the documents: 3-word shingles, 2 differing bits at most."""
    return near_duplicate_groups(documents(spark, sf_dir))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2048 tokens."""
    return count_tokens(documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"))


#: Notices whose exact places are counted by themselves.
NAMED_LICENCES = ("gnu general public license", "apache license", "cc by", "mit license")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of each document: exact places of the best-known names, labels of all
    notices, and how close the closest one comes to its wording."""
    found = find_notices(documents(spark, sf_dir).select("doc_id", "text"))
    exact = F.filter("notices", lambda n: (n["edits"] == 0) & n["notice"].isin(*NAMED_LICENCES))
    words = F.transform("exact", lambda n: n["word"])

    def labels(notices: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    closeness = F.array_max(F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["notice"])))
    return found.withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        labels("exact").alias("base_labels"), labels("notices").alias("labels"), F.coalesce(closeness, F.lit(0.0)).alias("score"),
    )


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary overlap in each document."""
    aligned = align_tokenizers(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts by single words."""
    return importance_draw(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), longest=1)
