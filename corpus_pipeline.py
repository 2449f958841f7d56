"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the rows for the next one. All
but the last keep the columns of the documents table. ``run`` writes every stage's
result before the next begins, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.llm.mixing import mix_sources
from qualitymeter.llm.ngramjoin import keep_one_of_each
from qualitymeter.llm.pieces import encode_pieces
from qualitymeter.llm.quality import KEEP_FROM, fit_rules, score_documents
from qualitymeter.llm.repeats import remove_repeats
from qualitymeter.llm.worktables import stored
from qualitymeter.tables import read_table

# Passages of more than 50 words are longer than this in every language of the corpus.
PASSAGE_BYTES = 200
SOURCE_WEIGHTS = (5, 2, 1)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the rules learnt from the labels table reject."""
    model = fit_rules(docs, read_table(spark, tables_dir, "labels"))
    return score_documents(docs, model, output="_score").where(F.col("_score") >= KEEP_FROM).drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return remove_repeats(docs, PASSAGE_BYTES).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources weigh 5, 2, 1 in turn."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids with the byte span of every piece, and the text decoded from them."""
    encoded = encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", "lang", "source", "text", "encoded.*")


STAGES = [
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_by_source),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
