"""Small edge-case tables for tests. All data is synthetic, including the corrupted files."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from pigeonhole.sources import tables

NAN, INF = float("nan"), float("inf")
SCHEMAS = {**tables.SCHEMAS, "documents": "doc_id bigint, text string, lang string"}
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}
TOPICS = {
    "grain": "wheat corn harvest tonnes".split(),
    "crude": "oil barrel opec refinery".split(),
    'trade, "fair"': "tariff deficit export quota".split(),
    "": "nameless blank void".split(),
}
COMMON_WORDS = "the of price, rose fell won't U.S. said market a 1.5% café 木".split()
EDGE_CASE_TEXTS = [
    "",
    "  \t ",
    " leading  and trailing  ",
    "line\nbreaks\r\nand\ttabs\x0bwheat\x0c",
    "no\u00a0break\u2003em\u2028line\x1funit\x85next",
    "CAFÉ cafe\u0301 Straße \U0001f4c8 oil\\barrel",
    "the of and",
    "x" * 5000 + " oil" * 3000,
]
EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\",
    "NaN",
    "é木",
    "Grain",
]


def at(hours):
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def write(data_dir, rows_by_table):
    """Write each table as a single Parquet file and return the directory path."""
    for table_name, table_rows in rows_by_table.items():
        write_parquet_file(data_dir / f"{table_name}.parquet", table_name, table_rows)
    return str(data_dir)


def write_parquet_file(path, table_name, table_rows):
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in table_rows], schema
        ),
        path,
    )


def rows():
    rng = random.Random(7)
    return {
        "corpus_files": corpus_files(rng),
        "articles": make_articles(rng),
        "article_changes": article_changes(),
        "lexicon_lines": lexicon_lines(),
        "term_vectors": term_vectors(rng),
        "holdout_predictions": [
            (run_id, classifier, *rest)
            for run_id, classifier, _, *rest in fold_predictions(rng)
        ],
        "fold_predictions": fold_predictions(rng),
        "result_files": result_files(rng),
        "tuning_trials": tuning_trials(rng),
        "annotated_texts": annotated_texts(),
        "documents": [
            (row_id - 20, text, category)
            for row_id, _, _, category, text, _ in make_articles(rng)
        ],
    }


def generate_text(rng, category):
    words = rng.choices(TOPICS[category], k=rng.randint(1, 5)) + rng.choices(
        COMMON_WORDS, k=6
    )
    return " ".join(rng.sample(words, len(words)))


def corpus_files(rng):
    files = {
        "training/grain/0001": b" Wheat up \r\n\r\n corn  down\t\n",
        "training/grain/1": b"the same id, by leading zeros",
        "training/wheat/0001": b"Wheat\rup\x00\x03\n\x1f",
        "test/wheat/0001": b"",
        "test/only in test/2": b" \n\t\r\n",
        "training/a.b~c/999999999999999999": "\ufeffmark \ufffd won't «cut» oil-prices!\u00a0\n\u2028".encode(),
        "training/é/3": b"accented folder",
        "training/lost/4": None,
        "test/lost/5": b"listed, because its training folder exists",
        "test/grain/6": b"stray \xfc",
        "test/grain/7": b"cut \xe2\x82",
        "test/grain/8": b"overlong \xc0\xaf",
        "test/grain/9": b"surrogate \xed\xa0\x80",
        "test/grain/notes": b"not an id",
        "test/grain/notes.gz": b"not compressed either",
        "test/grain/1234567890123456789": b"too long",
        "test/grain/12\n": b"line end in the name",
        "test/grain/-1": None,
        "Training/grain/10": b"wrong case",
        "training/grain/deep/11": b"too deep",
        "training//12": b"no category",
        "training/13": b"too shallow",
        "../../14": b"outside the root",
    }
    for doc_id in range(100, 160):
        for category in rng.sample(["grain", "crude"], 1 + (doc_id % 7 == 0)):
            split = "training" if doc_id % 4 else "test"
            files[f"{split}/{category}/{doc_id:06d}"] = (
                generate_text(rng, category).replace(" ", "\n  ", 2).encode()
            )
    return [(path, content, at(rng.randrange(100))) for path, content in files.items()]


def make_articles(rng):
    articles = [
        (1, "training", "grain", "wheat first"),
        (1, "training", "grain", "wheat second"),
    ]
    articles += [
        (2, "training", "crude", "oil"),
        (2, "training", "crude", None),
        (2, "test", "crude", "oil"),
    ]
    articles += [
        (3, "validation", "grain", "corn corn"),
        (3, "", "crude", "oil oil"),
        (3, "test", "Grain", "novel"),
    ]
    articles += [
        (4, "test", "\U0001f4c8", "oil up"),
        (4, "test", "\uff21", " "),
        (5, "test", None, None),
    ]
    for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10):
        articles += [
            (doc_id, "training", "grain", text),
            (doc_id, "test", "crude", text),
            (doc_id, "test", None, text),
        ]
    for doc_id in range(100, 200):
        for category in rng.sample(list(TOPICS), 1 + (doc_id % 6 == 0)):
            articles.append(
                (
                    doc_id,
                    "training" if doc_id % 4 else "test",
                    category,
                    generate_text(rng, category),
                )
            )
    return [
        (row_id, *article, at(rng.randrange(-30, 120)))
        for row_id, article in enumerate(articles)
    ]


def article_changes():
    changes = [
        (1, 1, "training", "grain", "delete", "ignored text", at(5)),
        (2, 1, "training", "grain", "put", "an older put", at(4)),
        (3, 2, "training", "crude", "put", "oil barrel", at(-1000)),
        (4, 2, "training", "crude", "put", None, at(9)),
        (5, 2, "test", "crude", "delete", None, at(3)),
        (6, 2, "test", "crude", "put", "", at(3)),
        (7, 900, "test", "grain", "put", "wheat harvest", at(1)),
        (8, 901, "test", "grain", "delete", None, at(1)),
        (9, 902, "test", None, "put", "opec oil", at(1)),
        (10, 3, "", "crude", "PUT", "wrong kind", at(1)),
    ]
    return changes + changes[1:7] + changes[6:7] * 5


def lexicon_lines():
    lexicons = {
        "stopwords": ["the", "of", "won", "t", "The", "said ", "", "the", "won't"],
        "punctuation": [
            ",",
            ".",
            "'",
            "- dash",
            "",
            "]",
            "^",
            "\\",
            "«",
            "\U0001f4c8",
            ",",
            "&",
            "[",
        ],
        "other": ["oil", "a"],
    }
    return [
        (name, line_no, line)
        for name, lines in lexicons.items()
        for line_no, line in enumerate(lines, 1)
    ]


def term_vectors(rng):
    """Generate sparse term vectors. In valid training rows, feature 3 is constant and feature 5 is never zero."""
    vectors = []
    for i in range(140):
        label, split = rng.choice([0.0, 0.0, 2.0, 7.0]), "training" if i % 4 else "test"
        weights = {
            int(10 * label) + rng.randrange(10, 15): rng.choice([1.5, 3.0, 4.5])
            for _ in range(2)
        }
        weights |= {
            rng.choice([0, 9000, 262143]): rng.choice([0.0, 2.0]),
            rng.randrange(10, 85): 1.5,
        }
        weights |= {20000: rng.random() + label / 10} if i % 3 else {}
        weights |= (
            {3: 2.0, 5: rng.choice([1.0, 2.0, 4.0])}
            if i % 4
            else {5: 0.5} if i % 8 else {}
        )
        fold = rng.choice([0, 1, 2, 3, 4, 5, 7, 8, 9])
        vectors.append(
            (
                split,
                label,
                fold,
                sorted(weights),
                [weights[index] for index in sorted(weights)],
            )
        )
    vectors += [
        ("training", 11.0, 2, [3, 5], [2.0, 1.0]),
        ("test", 40.0, 1, [], []),
        ("", 2.0, 1, [3], [9.0]),
    ]
    vectors += [
        ("training", 2.0, fold, [3, 5, 30], [2.0, 1.0, 3.0]) for fold in (None, -1, 10)
    ]
    vectors += [
        ("training", label, 1, [1], [1.0]) for label in (None, NAN, INF, -1.0, 0.5)
    ]
    invalid_vectors = [
        (None, [1.0]),
        ([1], None),
        ([1, 2], [1.0]),
        ([None], [1.0]),
        ([1], [None]),
        ([2, 1], [1.0, 1.0]),
    ]
    invalid_vectors += [
        ([1, 1], [1.0, NAN]),
        ([-1], [1.0]),
        ([262144], [1.0]),
        ([1], [NAN]),
        ([1], [INF]),
        ([1], [-0.1]),
    ]
    vectors += [("training", 0.0, 1, *vector) for vector in invalid_vectors]
    return [
        (row_id, row_id // 2, split, "any", *rest)
        for row_id, (split, *rest) in enumerate(vectors)
    ]


def fold_predictions(rng):
    classifiers_by_run = {
        1: ["NB", "DT", "RF", "é/=%+ x", ""],
        2: ["NB", "nb", "__HIVE_DEFAULT_PARTITION__"],
        2**62: ["007"],
    }
    predictions = []
    for run_id, classifiers in classifiers_by_run.items():
        for classifier_index, classifier in enumerate(classifiers):
            for doc_id in range(40 - 6 * classifier_index):
                label = float(doc_id % 4)
                prediction = (
                    label
                    if rng.random() < 0.4 + classifier_index / 8
                    else float(rng.randrange(6))
                )
                predictions.append(
                    (
                        run_id,
                        classifier,
                        doc_id // 8,
                        doc_id // 2,
                        rng.choice(EDGE_CASE_NAMES),
                        label,
                        prediction,
                    )
                )
    predictions += [
        (3, classifier, fold, fold, "a", 0.0, 0.0)
        for classifier in ("NB", "DT")
        for fold in range(3)
    ]
    predictions += [
        (4, "NB", 0, 1, None, 0.0, 1.0),
        (4, "DT", 0, 1, None, 0.0, 0.0),
        (4, "RF", 1, 2, None, 1.0, 1.0),
    ]
    predictions += [
        (run_id, "NB", 0, 1, "a", *pair)
        for run_id in (1, 5)
        for pair in [(None, 1.0), (NAN, NAN), (1.0, None)]
    ]
    predictions += [(*row[:-1], 2.0) for row in predictions[:60:3]]
    timestamped_rows = [(*row, at(rng.randrange(6) / 2)) for row in predictions]
    return timestamped_rows + timestamped_rows[:10]


def result_files(rng):
    header = "class,label,prediction\n"
    edge_case_lines = [
        '"a,""b""",1,2.50',
        '"",0.0,0.0',
        ",0.0,1.0",
        ' a ,"1.0","1.0"',
        "",
        'in"side,2.0,2.0',
    ]
    malformed_lines = [
        "a,1.0",
        "a,1.0,2.0,3.0",
        "a,1.,2",
        "a,-1,2",
        "a,1,NaN",
        '"open,1,2',
        '"a"b,1,2',
        "a, 1,2",
        " ",
    ]
    files = {
        "run_1/NB/a.csv": header
        + "\n".join(edge_case_lines + malformed_lines + edge_case_lines),
        "run_1/NB/b.csv": "label,prediction\r\n0.0,0.0\r\n\r\n3.0,4.0\r\na,0.0,0.0\r\n1.0,1.0\r",
        "run_001/DT/CV_07/c.csv": header + header + "a,0.0,0.0\n",
        "run_999999999999999999/RF/CV_999999999/d.csv": header + "a,0.0,1.0",
        "run_1/DT/header only.csv": header.strip(),
        "run_1/DT/CV_1/no header.csv": "a,0.0,0.0\n",
        "run_1/DT/empty.csv": "",
        "run_1/DT/CV_1/lost.csv": None,
    }
    ignored_paths = [
        "run_1/NB/_SUCCESS",
        "run_1/NB/.a.csv",
        "run_1/NB/_temporary/0/a.csv",
        "run_x/NB/a.csv",
        "run_1/a.csv",
    ]
    files |= dict.fromkeys(ignored_paths, header + "a,9.0,9.0\n")
    for classifier_index, classifier in enumerate(["NB", "DT", "RF"]):
        for part in range(8 - 2 * classifier_index):
            labels = [rng.randrange(3) for _ in range(6)]
            lines = [
                f"c{label},{label}.0,{label if rng.random() < 0.3 * classifier_index else 0}.0\n"
                for label in labels
            ]
            files[f"run_2/{classifier}/CV_{part // 2}/part-{part}.csv"] = (
                header + "".join(lines)
            )
    return [(path, content, at(rng.randrange(100))) for path, content in files.items()]


def tuning_trials(rng):
    trials = []
    for search_id, classifier, metric_name in [
        (1, "NB", "accuracy"),
        (1, "RF", "log_loss"),
        (2, "nb", "f1"),
    ]:
        for config_no in range(9):
            smoothing = [1.0, 0.5, 1e-7, 2e10, -0.0, NAN, INF, None, 0.1][config_no]
            params = (
                50 * config_no,
                smoothing,
                None,
                32,
                10,
                rng.choice(["gini", "", None]),
            )
            for fold in [*range(10), 3, 3]:
                metric = rng.choice([0.5, 0.75, 0.75 + 1e-12] * 8 + [None, NAN, INF])
                trials.append(
                    (
                        search_id,
                        classifier,
                        config_no,
                        *params,
                        fold,
                        metric_name,
                        metric,
                    )
                )
    null_params = (None,) * 6
    trials += [
        (3, "NB", config_no, *null_params, fold, "accuracy", 0.5)
        for config_no in range(9)
        for fold in range(10)
    ]
    trials += [
        (4, "DT", 27, *null_params, -1, "accuracy", 0.5),
        (5, "DT", 0, *null_params, 0, "accuracy", None),
    ]
    timestamped_rows = [
        (trial_id, *trial, at(rng.randrange(3)))
        for trial_id, trial in enumerate(trials)
    ]
    return timestamped_rows + timestamped_rows[::9]


def annotated_texts():
    training_examples = [
        ("it's up.", [2, 7]),
        ("Dr. Oil fell, 1.5% off.", [12, 17, 22]),
        ("cannot", [3]),
        ("", []),
    ] * 3
    test_examples = [
        ("He's Dr. Corn.", [2, 13]),
        ("\u2003\U0001f4c8\tİ's\x1f 2.5%  CANNOT ", [4, 11, 17]),
    ]
    test_examples += [
        (" ", []),
        ("", []),
        ("x" * 5000 + " up." * 3000, list(range(5003, 17000, 4))),
    ]
    invalid_examples = [
        (None, []),
        ("a.", None),
        *[
            ("a. b.", offsets)
            for offsets in ([1, 1], [4, 1], [0], [5], [2], [3], [None])
        ],
    ]
    splits = {
        "training": training_examples + invalid_examples,
        "test": test_examples + invalid_examples,
    }
    return [
        (row_id, *row)
        for row_id, row in enumerate(
            (split, *example)
            for split, examples in splits.items()
            for example in examples
        )
    ]
