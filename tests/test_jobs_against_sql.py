"""Compare each job that can be expressed in SQL with its DuckDB reference query on every test dataset."""

import pytest

from pigeonhole.plans import (
    corpus,
    corpus_sql,
    features,
    features_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    searches,
    searches_sql,
    vocabulary,
    vocabulary_sql,
)
from pigeonhole.streaming import corpus as corpus_streams
from pigeonhole.streaming import corpus_sql as corpus_streams_sql
from pigeonhole.streaming import monitoring, monitoring_sql
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    corpus.corpus_import: corpus_sql.IMPORTED_TEXTS,
    corpus.corpus_folder_scan: corpus_sql.UNPACKED_TEXTS,
    corpus.multilabel_import: corpus_sql.MULTILABEL_ARTICLES,
    corpus.clean_corpus: corpus_sql.CLEAN_TEXTS,
    corpus.corpus_manifest: corpus_sql.LISTED_FILES,
    corpus.corpus_rejects: corpus_sql.REJECTED_FILES,
    corpus.category_profile: corpus_sql.CATEGORY_SIZES,
    corpus.category_cooccurrence: corpus_sql.SHARED_ARTICLES,
    corpus.corpus_upsert: corpus_sql.MERGED_FILINGS,
    corpus.idf_refresh: corpus_sql.REFRESHED_FREQUENCIES,
    vocabulary.strip_punctuation: vocabulary_sql.STRIPPED_TEXTS,
    vocabulary.tokenize_articles: vocabulary_sql.FILTERED_TOKENS,
    vocabulary.term_counts: vocabulary_sql.WORD_COUNTS,
    vocabulary.vocabulary_budget: vocabulary_sql.VOCABULARY_SUMMARY,
    vocabulary.hash_collisions: vocabulary_sql.COLLIDING_TOKENS,
    vocabulary.category_top_terms: vocabulary_sql.TOP_TOKENS,
    vocabulary.vocabulary_coverage: vocabulary_sql.UNSEEN_TEST_TOKENS,
    features.label_index: features_sql.LABELS,
    features.hashed_term_counts: features_sql.BUCKET_COUNTS,
    features.idf_weights: features_sql.IDF_WEIGHTS,
    features.featurize_corpus: features_sql.TFIDF_WEIGHTS,
    features.featurize_with_saved_model: features_sql.TEST_WEIGHTS_FROM_TRAINING,
    features.vector_validation: features_sql.VECTOR_STATUSES,
    features.minmax_scale: features_sql.SCALED_VALUES,
    models.kfold_split: models_sql.ARTICLE_FOLDS,
    models.kfold_by_column: models_sql.FOLD_SET_SIZES,
    reports.class_report: reports_sql.CLASS_SCORES,
    reports.classifier_summary: reports_sql.CLASSIFIER_SCORES,
    reports.fold_metrics: reports_sql.FOLD_SCORES,
    reports.anova_oneway: reports_sql.ANOVA,
    reports.paired_fold_test: reports_sql.PAIRED_T_TESTS,
    reports.class_f1_across_folds: reports_sql.F1_ACROSS_FOLDS,
    reports.confusion_matrix: reports_sql.CONFUSION_CELLS,
    reports.classifier_agreement: reports_sql.AGREEMENT,
    reports.mcnemar_test: reports_sql.MCNEMAR_TESTS,
    reports.multilabel_accuracy: reports_sql.MULTILABEL_SCORES,
    reports.label_dictionary: reports_sql.LABEL_NAMES,
    reports.predictions_csv_export: reports_sql.ALL_PREDICTIONS,
    reports.result_files_import: reports_sql.IMPORTED_PREDICTIONS,
    reports.holdout_report: reports_sql.HOLDOUT_FILE_SCORES,
    searches.best_config_per_search: searches_sql.BEST_CONFIGS,
    searches.parameter_effects: searches_sql.SCORES_BY_SETTING,
    searches.unfinished_trials: searches_sql.PENDING_TRIALS,
    corpus_streams.stream_corpus_import: corpus_streams_sql.DATED_TEXTS,
    corpus_streams.stream_corpus_upsert: corpus_sql.MERGED_FILINGS,
    monitoring.stream_vocabulary_growth: monitoring_sql.VOCABULARY_GROWTH,
    monitoring.stream_fold_metrics: monitoring_sql.FOLD_FILE_SCORES,
    monitoring.stream_hourly_accuracy: monitoring_sql.HOURLY_ACCURACY,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL_BY_JOB[job])
