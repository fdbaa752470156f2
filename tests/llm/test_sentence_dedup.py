"""Test sliding-window sentence deduplication against a brute-force scan in document order."""

import re

import pytest

from pigeonhole.llm import jobs
from pigeonhole.llm.sentence_dedup import SpanRule, remove_repeated_sentences
from tests.llm.corpora import (
    documents,
    is_earlier,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, read_table_rows

SENTENCE_PATTERN = re.compile(
    r""".*?(?:(?:\n|[.!?]["')\]”’»]*\s|[。！？])\s*|\Z)""", re.DOTALL | re.ASCII
)


def deduplicate_by_brute_force(rows, rule=SpanRule()):
    first_doc_ids = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        segments = SENTENCE_PATTERN.findall(text or "")
        sentences = [
            (index, words)
            for index, segment in enumerate(segments)
            if (words := segment.encode().lower().split())
        ]
        seen, removed = set(), set()
        for size in range(1, max(rule.sentences, rule.min_words) + 1):
            for start in range(len(sentences) - size + 1):
                indices, words = zip(*sentences[start : start + size])
                span = tuple(map(tuple, words))
                if sum(map(len, span)) >= (
                    rule.min_words if size >= rule.sentences else rule.long_words
                ):
                    if (
                        is_earlier(first_doc_ids.setdefault(span, doc_id), doc_id)
                        or span in seen
                    ):
                        removed.update(indices)
                    seen.add(span)
        doc_words = [word for _, words in sentences for word in words]
        offset = 0
        for index, words in sentences:
            n_context = rule.long_words - len(words)
            for n_before in {0, n_context // 2, n_context}:
                if (
                    n_context > 0
                    and 0 <= offset - n_before <= len(doc_words) - rule.long_words
                ):
                    span = (
                        n_before,
                        len(words),
                        *doc_words[
                            offset - n_before : offset - n_before + rule.long_words
                        ],
                    )
                    if (
                        is_earlier(first_doc_ids.setdefault(span, doc_id), doc_id)
                        or span in seen
                    ):
                        removed.add(index)
                    seen.add(span)
            offset += len(words)
        yield {
            "doc_id": doc_id,
            "text": text
            and "".join(
                segment for i, segment in enumerate(segments) if i not in removed
            ),
        }


def collect_deduplicated_texts(spark, texts, rule=SpanRule()):
    deduplicated_df = remove_repeated_sentences(
        documents(spark, list(enumerate(texts))), rule
    )
    return [row.kept_text for row in deduplicated_df.orderBy("doc_id").collect()]


def test_removes_only_later_occurrences_of_complete_spans(spark):
    texts = [
        "A b. C d! E f? G h.",
        "New. a  B.\nC d! E f? End.",
        "A b. C d! Other.",
        "X. Y. Z. Then. X. Y. Z.",
    ]
    expected = [
        "A b. C d! E f? G h.",
        "New. End.",
        "A b. C d! Other.",
        "X. Y. Z. Then. ",
    ]
    assert collect_deduplicated_texts(spark, texts, SpanRule(min_words=1)) == expected


def test_removes_long_duplicate_sentence_but_keeps_span_below_min_words(spark):
    passage = generate_text(0, 55).replace(".", "")
    texts = [
        f"Yes. No. Maybe. One.\n{passage}\nBye.",
        f"Yes. No. Maybe. Two.\n{passage}\nSo long.",
    ]
    assert collect_deduplicated_texts(spark, texts) == [
        texts[0],
        "Yes. No. Maybe. Two.\nSo long.",
    ]


def test_removes_duplicate_passage_of_single_word_lines(spark):
    lines = "".join(f"item{n}\n" for n in range(60))
    texts = [
        lines,
        lines,
        f"Before.\n{lines}After.",
        f"{lines}Between.\n{lines}".replace("item", "entry"),
    ]
    assert collect_deduplicated_texts(spark, texts) == [
        lines,
        "",
        "Before.\nAfter.",
        f"{lines}Between.\n".replace("item", "entry"),
    ]


def test_removes_short_sentences_at_both_ends_of_duplicate_passage(spark):
    passage = "A. B. C. D e f g h i j k l m. N. O. P. "
    texts = [f"One. {passage}Two.", f"Three. {passage}Four."]
    assert collect_deduplicated_texts(spark, texts) == [texts[0], "Three. Four."]


@pytest.mark.parametrize(
    "sizes", [(28, 7, 21, 29), (1, 25, 25), (25, 25, 1), (24, 2, 1, 24), (28, 1, 15)]
)
def test_removes_only_complete_sentences_when_duplicate_starts_and_ends_mid_sentence(
    spark, sizes
):
    head, *middle, tail = (
        " ".join(f"w{part}x{n}" for n in range(size)) for part, size in enumerate(sizes)
    )
    passage = ". ".join([head, *middle, tail])
    texts = [
        f"One {passage} two.",
        f"Three {passage} four.",
        f"{generate_text(1, 40)} {middle[0]}. {generate_text(2, 40)}",
    ]
    assert collect_deduplicated_texts(spark, texts) == [
        texts[0],
        f"Three {head}. {tail} four.",
        texts[2],
    ]


def test_handles_edge_cases_and_column_name_collisions(spark):
    deduplicated_df = remove_repeated_sentences(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    assert_rows(
        deduplicated_df.selectExpr("doc_id", "kept_text AS text"),
        list(deduplicate_by_brute_force(make_edge_case_rows())),
    )


def test_handles_input_without_sentences(spark):
    assert collect_deduplicated_texts(spark, []) == []
    assert collect_deduplicated_texts(spark, [None, "", " \n"]) == [None, "", " \n"]


def test_job_matches_brute_force_on_generated_documents(spark, generated_dir):
    data_dir = str(generated_dir / "sf0.01")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_rows(
        jobs.sentence_span_dedup(spark, data_dir).select("doc_id", "text"),
        list(deduplicate_by_brute_force(rows)),
    )
