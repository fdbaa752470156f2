"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = """row doc_no text_key serial salt n_salts size start end node count place position shard slot score
    verdict removed_spans n_removed kept_text range_no base rank offset part kept a b""".split()


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_df(spark, full_rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in [*CLASHING_NAMES, "dotted.name"]}
    )


def generate_text(seed, n_words, syllables="ba ke li mo nu ra se ti vo zu é ñ".split()):
    """Generate deterministic synthetic text with eight words per sentence."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 8 == 7) for i, word in enumerate(words))


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, and duplicate texts, rows and ids."""
    shared_text = generate_text("shared", 80)
    long_text = generate_text("long", 120_000)
    return [
        (1, generate_text(1, 200), "en", "web"),
        (2, None, "en", "web"),
        (3, "", None, "books"),
        (4, " \t\n", "en", None),
        (
            5,
            f"{generate_text(5, 64)}\n{shared_text}\n{generate_text(55, 64)}",
            "en",
            "Books",
        ),
        (6, f"{shared_text} {generate_text(6, 96)}", None, None),
        (7, generate_text(1, 200), "en", "ébooks"),
        (8, generate_text(8, 50), "en", "web"),
        (8, generate_text(8, 50), "en", "web"),
        (9, generate_text(9, 50), "en", "web"),
        (9, f"{generate_text(99, 48)} {shared_text}", "en", "books"),
        (None, generate_text(10, 40), "en", "web"),
        (None, shared_text, "en", "web"),
        (-11, f"{long_text} {generate_text('ending', 64)}", "en", "books"),
        (2**62, generate_text("ending", 64), "en", "web"),
        (13, "a" * 5000, "en", "web"),
        (14, "a" * 70 + "\x00" * 70 + " 𝒳 😀", "en", "web"),
        (15, "12 345 !?", "en", "web"),
    ]


def is_earlier(first_id, second_id):
    return first_id is not None and (second_id is None or first_id < second_id)


def find_component_ids(ids, has_edge):
    """Return the minimum id in the connected component of each list index, using breadth-first search."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited = [start]
            for node in visited:
                visited += [
                    other
                    for other in set(range(len(ids))) - set(visited)
                    if has_edge(node, other)
                ]
            min_id = min(
                (ids[node] for node in visited if ids[node] is not None), default=None
            )
            component_ids |= dict.fromkeys(visited, min_id)
    return [component_ids[i] for i in range(len(ids))]
