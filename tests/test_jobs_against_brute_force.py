"""Compare jobs that cannot be expressed in SQL with brute-force reference implementations on every test dataset."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from pigeonhole.plans import (
    classification,
    corpus_sql,
    experiment,
    features,
    models,
    reports,
    reports_sql,
    vocabulary,
)
from pigeonhole.streaming import corpus as corpus_streams
from pigeonhole.streaming import monitoring_sql
from tests import brute_force
from tests.brute_force import FeaturizedCorpus, NaiveBayes, read_valid_vectors, split
from tests.support import assert_rows, collect_rows, run_duckdb_sql, read_table_rows


def read_training_vectors(data_dir):
    return split(read_valid_vectors(data_dir), "training")


def featurize_articles(data_dir):
    return FeaturizedCorpus(read_table_rows(data_dir, "articles"))


def test_chi2_scores(spark, data_dir):
    expected = [
        {
            "feature": feature,
            "statistic": statistic,
            "dof": dof,
            "p_value": max(log_p, math.log(1e-300)),
        }
        for feature, (statistic, dof, log_p) in brute_force.chi_square(
            read_training_vectors(data_dir)
        ).items()
    ]
    log_p_df = features.chi2_scores(spark, data_dir).selectExpr(
        "* EXCEPT (p_value)", "ln(p_value) AS p_value"
    )
    assert_rows(log_p_df, expected)


def test_chi2_select_ranks_features_and_writes_reduced_vectors(
    spark, data_dir, tmp_path
):
    ranked = brute_force.select(read_training_vectors(data_dir), 8000)
    position = {feature: index for index, feature in enumerate(sorted(ranked))}
    expected = [
        {"feature": f, "rank": rank, "position": position[f]}
        for rank, f in enumerate(ranked, 1)
    ]
    assert_rows(features.chi2_select(spark, data_dir, str(tmp_path)), expected)

    schema = "row_id bigint, indices array<int>, weights array<double>"
    saved_rows = collect_rows(
        spark.read.schema(schema).parquet(f"{tmp_path}/selected_vectors")
    )
    assert {
        row["row_id"]: list(zip(row["indices"], row["weights"])) for row in saved_rows
    } == {
        row["row_id"]: [
            (position[f], weight)
            for f, weight in row["vector"].items()
            if f in position
        ]
        for row in read_valid_vectors(data_dir)
    }


def test_selection_stability(spark, data_dir):
    ranks = defaultdict(list)
    for _, training, _ in brute_force.iter_fold_splits(read_training_vectors(data_dir)):
        for rank, feature in enumerate(
            brute_force.select(training, 4025) if training else [], 1
        ):
            ranks[feature].append(rank)
    expected = [
        {"feature": f, "n_folds": len(r), "best_rank": min(r), "worst_rank": max(r)}
        for f, r in ranks.items()
    ]
    assert_rows(features.selection_stability(spark, data_dir), expected)


def test_selected_terms(spark, data_dir):
    training = split(featurize_articles(data_dir).documents, "training")
    ranks = {
        feature: rank
        for rank, feature in enumerate(brute_force.select(training, 8000), 1)
    }
    counts = defaultdict(Counter)
    for row in training:
        for token in brute_force.tokens(row["text"]):
            counts[token][row["category"]] += 1
    expected = [
        {
            "token": token,
            "feature": f,
            "rank": ranks[f],
            "n": n.total(),
            "top_category": max(sorted(n), key=n.get),
        }
        for token, n in counts.items()
        if (f := brute_force.bucket(token)) in ranks
    ]
    assert_rows(features.selected_terms(spark, data_dir), expected)


def test_naive_bayes_model(spark, data_dir):
    model = NaiveBayes(read_training_vectors(data_dir))
    actual = models.naive_bayes_model(spark, data_dir).toArrow().to_pandas()
    assert len(actual) == len(model.labels) * 8000
    for index, label in enumerate(model.labels):
        label_rows = (
            actual[actual["label"] == label].set_index("feature").loc[model.features]
        )
        assert abs(label_rows["log_prior"] - model.log_prior[index]).max() < 1e-10
        assert (
            abs(label_rows["log_likelihood"] - model.log_likelihood[index]).max()
            < 1e-10
        )


def test_naive_bayes_holdout(spark, data_dir):
    assert_rows(
        classification.naive_bayes_holdout(spark, data_dir),
        brute_force.holdout(featurize_articles(data_dir).documents),
    )


def test_cross_validate_naive_bayes(spark, data_dir):
    folds = {
        row["row_id"]: row["fold"]
        for row in collect_rows(models.kfold_split(spark, data_dir))
    }
    documents = [
        {**row, "fold": folds[row["row_id"]]}
        for row in featurize_articles(data_dir).documents
    ]
    assert_rows(
        classification.cross_validate_naive_bayes(spark, data_dir),
        brute_force.predict_out_of_fold(documents),
    )


def test_tune_naive_bayes(spark, data_dir):
    folds = {
        row["row_id"]: row["fold"]
        for row in collect_rows(models.kfold_split(spark, data_dir))
    }
    documents = [
        {**row, "fold": folds[row["row_id"]]}
        for row in featurize_articles(data_dir).documents
    ]
    training = split(documents, "training")
    test = split(documents, "test")
    means = {
        row["config_no"]: row["mean_accuracy"]
        for row in brute_force.grid_scores(training)
    }

    actual = collect_rows(
        classification.tune_naive_bayes(spark, data_dir).orderBy("config_no")
    )
    assert [row["mean_accuracy"] for row in actual] == pytest.approx(
        [means.get(config_no) for config_no in range(9)]
    )
    best = max(actual, key=lambda row: row["mean_accuracy"] or 0)
    model = NaiveBayes(
        training, best["smoothing"], brute_force.select(training, best["num_features"])
    )
    accuracy = (
        brute_force.scores(model.predict(test))["accuracy"]
        if training and test
        else None
    )
    assert [row["is_best"] for row in actual] == [row is best for row in actual]
    assert [row["holdout_accuracy"] for row in actual] == [
        accuracy if row is best else None for row in actual
    ]


def test_cv_grid_scores_and_best_refit(spark, data_dir):
    vectors = read_valid_vectors(data_dir)
    training = [row for row in split(vectors, "training") if row["fold"] in range(10)]
    scores = brute_force.grid_scores(training)
    assert_rows(models.cv_grid_scores(spark, data_dir), scores)

    expected = []
    if scores:
        best = min(
            scores, key=lambda row: (-round(row["mean_accuracy"], 9), row["config_no"])
        )
        model = NaiveBayes(
            training,
            best["smoothing"],
            brute_force.select(training, best["num_features"]),
        )
        expected = [
            {**row, "config_no": best["config_no"]}
            for row in model.predict(split(vectors, "test"))
        ]
    assert_rows(models.cv_best_refit(spark, data_dir), expected)


def test_feature_budget_sweep(spark, data_dir):
    training = read_training_vectors(data_dir)
    test = split(read_valid_vectors(data_dir), "test")
    ranked = brute_force.select(training, 16000)
    expected = [
        {
            "num_features": k,
            "n_test": len(test),
            **brute_force.scores(model.predict(test)),
        }
        for k in (50, 342, 2339, 5367, 10683, 16000)
        for model in [NaiveBayes(training, 0.5, ranked[:k])]
        if training and test
    ]
    assert_rows(models.feature_budget_sweep(spark, data_dir), expected)


def test_grow_decision_tree(spark, data_dir):
    training = read_training_vectors(data_dir)
    expected = brute_force.tree(training, brute_force.select(training, 4025))
    assert_rows(models.grow_decision_tree(spark, data_dir), expected)


def test_classify_unlabelled(spark, data_dir):
    corpus = featurize_articles(data_dir)
    rows = read_table_rows(data_dir, "articles")
    unlabelled = [
        row for row in rows if row["category"] is None and row["text"] is not None
    ]
    predictions = NaiveBayes(corpus.documents).answers(
        [{"vector": corpus.weigh(row["text"])} for row in unlabelled]
    )
    expected = [
        {**row, "predicted_category": corpus.name(label), "probability": probability}
        for row, (label, probability) in zip(unlabelled, predictions)
    ]
    assert_rows(classification.classify_unlabelled(spark, data_dir), expected)


def test_stream_classify_articles(spark, data_dir):
    corpus = featurize_articles(data_dir)
    changes = {
        row["change_id"]: row for row in read_table_rows(data_dir, "article_changes")
    }.values()
    upserts = [
        row
        for row in changes
        if row["change_kind"] == "put" and row["text"] is not None
    ]
    model = NaiveBayes(split(corpus.documents, "training"))
    predictions = model.predict(
        [{**row, "vector": corpus.weigh(row["text"])} for row in upserts]
    )
    expected = [
        {**row, "predicted_category": corpus.name(row["prediction"])}
        for row in predictions
    ]
    assert_rows(corpus_streams.stream_classify_articles(spark, data_dir), expected)


def test_multilabel_classify(spark, data_dir):
    articles = run_duckdb_sql(data_dir, corpus_sql.MULTILABEL_ARTICLES).to_pylist()
    corpus = FeaturizedCorpus(
        [{**row, "category": row["categories"]} for row in articles]
    )
    predictions = brute_force.holdout(corpus.documents)
    expected = [
        {**row, "predicted_categories": corpus.name(row["prediction"])}
        for row in predictions
    ]
    assert_rows(classification.multilabel_classify(spark, data_dir), expected)


def test_cleaner_effect(spark, data_dir):
    lexicons = defaultdict(set)
    for row in read_table_rows(data_dir, "lexicon_lines"):
        lexicons[row["list_name"]].add(row["line"])
    translation_table = {
        ord(symbol[0]): " "
        for symbol in [*lexicons["punctuation"] - {""}, *"\t\n\x0b\x0c\r"]
    }

    def clean_text(text):
        words = (text or "").lower().translate(translation_table).split(" ")
        return text and " ".join(
            word for word in words if word and word not in lexicons["stopwords"]
        )

    raw = read_table_rows(data_dir, "articles")
    expected = []
    for variant, rows in {
        "raw": raw,
        "cleaned": [{**row, "text": clean_text(row["text"])} for row in raw],
    }.items():
        corpus = FeaturizedCorpus(rows)
        if split(corpus.documents, "training") and (
            predictions := brute_force.holdout(corpus.documents)
        ):
            sizes = {"n_features": len(corpus.idf), "n_test": len(predictions)}
            expected.append(
                {"variant": variant, **sizes, **brute_force.scores(predictions)}
            )
    assert_rows(classification.cleaner_effect(spark, data_dir), expected)


def test_documents_class_report(spark, data_dir):
    rows = read_table_rows(data_dir, "documents")
    corpus = FeaturizedCorpus(
        [
            {
                **row,
                "category": row["lang"],
                "split": "training" if row["doc_id"] % 4 else "test",
            }
            for row in rows
        ]
    )
    pairs = [
        (row["lang"], corpus.name(row["prediction"]))
        for row in brute_force.holdout(corpus.documents)
    ]
    expected = []
    for lang, support in Counter(lang for lang, _ in pairs).items():
        true_positives = pairs.count((lang, lang))
        n_predicted = sum(prediction == lang for _, prediction in pairs)
        f1 = 2 * true_positives / (support + n_predicted)
        scores = {
            "precision": true_positives / (n_predicted or 1),
            "recall": true_positives / support,
            "f1": f1,
        }
        expected.append({"lang": lang, **scores, "support": support})
    assert_rows(experiment.documents_class_report(spark, data_dir), expected)


def test_tukey_hsd(spark, data_dir):
    expected = list(
        brute_force.tukey_hsd(
            run_duckdb_sql(data_dir, reports_sql.FOLD_SCORES).to_pylist()
        )
    )
    actual_df = reports.tukey_hsd(spark, data_dir)
    assert_rows(actual_df.drop("p_value"), expected)
    assert_rows(
        actual_df.select("run_id", "metric", "a", "b", "p_value"),
        expected,
        tolerance=1e-5,
    )


def test_compare_classifiers(spark, data_dir):
    pairs = brute_force.tukey_hsd(
        run_duckdb_sql(data_dir, monitoring_sql.FOLD_FILE_SCORES).to_pylist()
    )
    anova_rows = run_duckdb_sql(data_dir, reports_sql.FOLD_FILE_ANOVA).to_pylist()
    anova = {
        (row["run_id"], row["metric"]): (row["f"], row["p_value"]) for row in anova_rows
    }
    expected = [
        {
            **pair,
            "f": f,
            "anova_p": p_value and max(p_value, 1e-4),
            "tukey_p": pair["p_value"],
        }
        for pair in pairs
        for f, p_value in [anova[pair["run_id"], pair["metric"]]]
    ]
    assert_rows(reports.compare_classifiers(spark, data_dir), expected, tolerance=1e-5)


def test_approx_vocabulary_size(spark, data_dir):
    words = defaultdict(list)
    for row in featurize_articles(data_dir).documents:
        words[row["category"]] += row["text"].lower().split()
    actual = collect_rows(vocabulary.approx_vocabulary_size(spark, data_dir))
    assert {row["category"]: row["n_words"] for row in actual} == {
        category: len(tokens) for category, tokens in words.items()
    }
    corpus_vocab = set().union(*words.values())
    for row in actual:
        assert row["vocab_size"] == pytest.approx(
            len(set(words[row["category"]])), rel=0.03, abs=1
        )
        assert row["corpus_vocab_size"] == pytest.approx(
            len(corpus_vocab), rel=0.03, abs=1
        )
        assert row["budget"] == 0.3 * row["corpus_vocab_size"]


def test_approx_frequent_terms(spark, data_dir):
    counts = Counter(
        word
        for row in read_table_rows(data_dir, "articles")
        for word in (row["text"] or "").lower().split()
    )
    total = counts.total()
    actual = collect_rows(vocabulary.approx_frequent_terms(spark, data_dir))
    assert {row["term"] for row in actual} >= {
        term for term, n in counts.items() if n >= 0.001 * total
    }
    for row in actual:
        assert row["n_words"] == total
        assert counts[row["term"]] >= 0.0008 * total
        assert abs(row["n"] - counts[row["term"]]) <= 0.0001 * total


def test_approx_feature_bins(spark, data_dir):
    weights = defaultdict(list)
    edges = defaultdict(list)
    for row in read_training_vectors(data_dir):
        for feature, weight in row["vector"].items():
            weights[feature].append(weight)
    for row in collect_rows(
        features.approx_feature_bins(spark, data_dir).orderBy("edge_no")
    ):
        edges[row["feature"]].append(row)
    assert edges.keys() == {
        feature for feature, values in weights.items() if len(values) >= 32
    }
    for feature, rows in edges.items():
        values = sorted(weights[feature])
        assert [(row["edge_no"], row["n_values"]) for row in rows] == [
            (i, len(values)) for i in range(1, 32)
        ]
        assert [row["edge"] for row in rows] == sorted(row["edge"] for row in rows)
        for row in rows:
            min_rank = bisect_left(values, row["edge"]) + 1
            max_rank = bisect_right(values, row["edge"])
            tolerance = 0.01 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= len(values) * row["edge_no"] / 32
                <= max_rank + tolerance
            )
