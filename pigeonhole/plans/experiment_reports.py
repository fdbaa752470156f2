"""Build an experiment's final report from its prediction files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from pigeonhole.execution import run_concurrently
from pigeonhole.operators import metrics, significance
from pigeonhole.plans.experiment import run_experiment
from pigeonhole.sources.experiment_files import has_stage, read_stage
from pigeonhole.sources.storage import materialize, resolve_output_folder, write_table


def experiment_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full experiment on the corpus files and build a report from the resulting prediction files."""
    folder = resolve_output_folder(spark, out_dir, "experiment_report")
    run_experiment(spark, data_dir, folder)
    return build_experiment_report(spark, folder, f"{folder}/reports")


def build_experiment_report(
    spark: SparkSession, experiment_dir: str, folder: str
) -> DataFrame:
    """Evaluate and compare the classifiers in an experiment directory without fitting any models.

    Writes ``class_report`` (sorted by label), ``classifier_summary``, ``fold_scores``, ``anova`` and ``pairwise``,
    and returns them in long format as ``(section, subject, item, measure, value)``. The sections are ``class``
    (hold-out scores per category), ``score`` (per hold-out and fold), and ``anova`` and ``tukey`` (per metric).
    """
    if not any(
        has_stage(spark, experiment_dir, stage) for stage in ("holdout", "folds")
    ):
        raise FileNotFoundError(
            f"{experiment_dir} holds no prediction files of an experiment."
        )
    group_cols = ["classifier"]
    label_counts = metrics.label_tallies(
        read_stage(spark, experiment_dir, "holdout"), group_cols, named=True
    )
    fold_scores = metrics.summarize_predictions(
        read_stage(spark, experiment_dir, "folds"), ["classifier", "fold"]
    )
    label_counts, fold_scores = run_concurrently(
        lambda: materialize(label_counts),
        lambda: write_table(fold_scores, f"{folder}/fold_scores"),
        spark=spark,
    )
    class_report, summary, anova, pairwise = run_concurrently(
        lambda: write_table(
            metrics.class_scores(label_counts).orderBy("classifier", "label"),
            f"{folder}/class_report",
        ),
        lambda: write_table(
            metrics.overall_scores(label_counts, group_cols),
            f"{folder}/classifier_summary",
        ),
        lambda: write_table(significance.anova(fold_scores, []), f"{folder}/anova"),
        lambda: write_table(significance.tukey(fold_scores, []), f"{folder}/pairwise"),
        spark=spark,
    )
    sections = [
        _unpivot_section(
            "class",
            class_report,
            "classifier",
            "category",
            "precision",
            "recall",
            "f1",
            "support",
        ),
        _unpivot_section(
            "score", summary, "classifier", "'holdout'", "n_rows", *metrics.METRICS
        ),
        _unpivot_section(
            "score",
            fold_scores,
            "classifier",
            "string(fold)",
            "n_rows",
            *metrics.METRICS,
        ),
        _unpivot_section("anova", anova, "'all'", "metric", "f", "p_value"),
        _unpivot_section(
            "tukey", pairwise, "concat(a, '-', b)", "metric", "diff", "p_value"
        ),
    ]
    return reduce(DataFrame.union, sections)


def _unpivot_section(
    section: str, table: DataFrame, subject: str, item: str, *measures: str
) -> DataFrame:
    id_cols = {"section": lit(section), "subject": expr(subject), "item": expr(item)}
    return table.withColumns(id_cols).unpivot(
        list(id_cols), list(measures), "measure", "value"
    )
