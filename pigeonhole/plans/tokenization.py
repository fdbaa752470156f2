"""Jobs that evaluate the tokenizer and the user-supplied stop-word and punctuation lists."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, size

from pigeonhole.execution import repartition_if_small
from pigeonhole.operators.boundary_tokenizer import (
    BoundaryTokenizer,
    boundary_scores,
    validate_annotations,
)
from pigeonhole.operators.cleaning import entry_usage
from pigeonhole.operators.corpus import TEST, TRAINING, get_accepted_files, in_split
from pigeonhole.plans.outputs import write_with_quarantine
from pigeonhole.sources.lexicons import PUNCTUATION, STOP_WORDS, read_list, write_list
from pigeonhole.sources.storage import resolve_output_folder, write_table, write_text
from pigeonhole.sources.tables import read_table

log = logging.getLogger(__name__)


def tokenizer_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a tokenizer on the annotated training texts, and score its boundaries on the test texts.

    Returns one row per valid test text, with its ``tokens`` and annotated, predicted and correct boundary counts.
    Writes the model, ``tokens``, ``quarantine`` and ``reports/boundary_scores.json``.
    """
    folder = resolve_output_folder(spark, out_dir, "tokenizer_holdout")
    validated_df = validate_annotations(
        repartition_if_small(read_table(spark, data_dir, "annotated_texts"))
    )
    valid_df = validated_df.where("reason IS NULL").drop("reason")
    rejected_df = validated_df.where("reason IS NOT NULL")
    texts = write_with_quarantine(valid_df, rejected_df, folder, "sound_texts")
    tokenizer = BoundaryTokenizer.fit(
        in_split(texts, TRAINING), f"{folder}/models/tokenizer"
    )
    test_df = in_split(texts, TEST)
    joined_df = tokenizer.tokenize(test_df, "text_id").join(
        test_df.selectExpr("text_id", "cuts AS annotated"), "text_id"
    )
    boundary_cols = {
        "n_annotated": "annotated",
        "n_predicted": "cuts",
        "n_right": array_intersect("annotated", "cuts"),
    }
    counts_df = joined_df.select(
        "text_id",
        "tokens",
        *(size(column).alias(name) for name, column in boundary_cols.items()),
    )
    scored_df = write_table(counts_df, f"{folder}/tokens")
    report = boundary_scores(scored_df).first().asDict()
    log.info("Boundary scores: %s", report)
    write_text(spark, f"{folder}/reports/boundary_scores.json", json.dumps(report))
    return scored_df


def lexicon_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the stop-word and punctuation lists from text files, and report what each entry removes from the corpus.

    Entries that never match, such as stop words containing uppercase letters or listed punctuation, have zero
    counts. The files are first written from ``lexicon_lines`` to the ``lists`` subfolder.
    """
    folder = resolve_output_folder(spark, out_dir, "lexicon_usage")
    lexicon_df = read_table(spark, data_dir, "lexicon_lines")
    paths = {name: f"{folder}/lists/{name}" for name in (STOP_WORDS, PUNCTUATION)}
    for name, path in paths.items():
        write_list(lexicon_df, name, path)
    lines = DataFrame.union(
        *(read_list(spark, name, path) for name, path in paths.items())
    )
    return entry_usage(
        get_accepted_files(
            repartition_if_small(read_table(spark, data_dir, "corpus_files"))
        ),
        lines,
    )
