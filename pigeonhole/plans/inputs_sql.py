"""DuckDB common table expressions (CTEs) over the input tables, shared by the other SQL queries."""

# Spark ML's 181 default English stop words.
STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
    herself it its itself they them their theirs themselves what which who whom this that these those am is
    are was were be been being have has had having do does did doing a an the and but if or because as until
    while of at by for with about against between into through during before after above below to from up
    down in out on off over under again further then once here there when where why how all any both each few
    more most other some such no nor not only own same so than too very s t can will just don should now i'll
    you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're
    they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't
    won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's
    there's what's when's where's who's why's would
""".split()

# Lowercase the `text` column and split it into words on Unicode whitespace.
WORDS = r"regexp_extract_all(lower(text), '[^\pZ\x09-\x0D\x1C-\x1F\x85]+')"

FILES = r"""
files AS (
    SELECT *,
        split_part(path, '/', 1) AS split,
        split_part(path, '/', 2) AS category,
        try_cast(regexp_extract(path, '/([0-9]{1,18})$', 1) AS BIGINT) AS doc_id,
        try(decode(content)) AS text,
        CASE
            WHEN NOT regexp_full_match(path, '(training|test)/[^/]+/[^/]+') THEN 'bad_path'
            WHEN doc_id IS NULL THEN 'bad_name'
            WHEN content IS NULL THEN 'unreadable'
            WHEN text IS NULL THEN 'bad_encoding'
        END AS reason
    FROM corpus_files
),
listed AS (
    SELECT * FROM files WHERE reason IS DISTINCT FROM 'bad_path'
    QUALIFY bool_or(split = 'training') OVER (PARTITION BY category)
),
imported AS (
    SELECT * REPLACE (coalesce(array_to_string(list_filter(
        list_transform(
            regexp_split_to_array(text, '\r\n|\r|\n'),
            lambda line: regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
        lambda line: line != ''), ' '), '') AS text)
    FROM files WHERE reason IS NULL
)"""

LEXICON = """
lexicon AS (
    SELECT
        coalesce(string_agg(DISTINCT left(line, 1), '') FILTER (list_name = 'punctuation'), '') AS marks,
        coalesce(list(line) FILTER (list_name = 'stopwords'), []) AS stop_words
    FROM lexicon_lines
)"""

ALL_TEXTS = "texts AS (SELECT * FROM articles WHERE text IS NOT NULL)"
LABELLED_TEXTS = (
    "texts AS (SELECT * FROM articles WHERE text IS NOT NULL AND category IS NOT NULL)"
)

# Requires a preceding CTE named `texts`.
TOKENS = rf"""
tokenized AS (
    SELECT *,
        CASE WHEN regexp_full_match(text, '[\x09-\x0D ]+') THEN []
            ELSE string_split(rtrim(regexp_replace(lower(text), '[\x09-\x0D]', ' ', 'g'), ' '), ' ')
        END AS all_tokens,
        list_filter(all_tokens, lambda token: token NOT IN ({", ".join(f"$${word}$$" for word in STOP_WORDS)}))
            AS kept_tokens
    FROM texts
),
tokens AS (SELECT * EXCLUDE (text, all_tokens, kept_tokens), unnest(kept_tokens) AS token FROM tokenized)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT & 4294967295::UBIGINT)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 1 << bits)} | ({value} >> {32 - bits}))"


_SCRAMBLED_BLOCK = _multiply_uint32(
    _rotate_left_uint32(_multiply_uint32("block", 0xCC9E2D51), 15), 0x1B873593
)
_NEXT_STATE = f"({_rotate_left_uint32('xor(state, block)', 13)} * 5 + {0xE6546B64}::UBIGINT) & 4294967295::UBIGINT"

# Must follow TOKENS. A token's feature index is the MurmurHash3 x86-32 (seed 42) of its UTF-8 bytes, modulo 2^18.
HASHED = f"""
token_bytes AS (SELECT DISTINCT token, strlen(token) AS size, hex(encode(token)) || '00000000' AS digits FROM tokens),
token_blocks AS (
    SELECT token, size, list_transform(
        list_transform(range(size // 4 + 1), lambda i: ('0x' || regexp_replace(
            substr(digits, 8 * i + 1, 8), '(..)(..)(..)(..)', '\\4\\3\\2\\1'))::UBIGINT),
        lambda block: {_SCRAMBLED_BLOCK}) AS blocks
    FROM token_bytes
),
token_states AS (
    SELECT token, xor(xor(
        list_reduce(blocks[:size // 4], lambda state, block: {_NEXT_STATE}, 42::UBIGINT), blocks[-1]),
        size::UBIGINT) AS h0
    FROM token_blocks
),
token_features AS (
    SELECT token,
        {_multiply_uint32("xor(h0, h0 >> 16)", 0x85EBCA6B)} AS h1,
        {_multiply_uint32("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2,
        (xor(h2, h2 >> 16) % 262144)::INTEGER AS feature
    FROM token_states
),
hashed AS (SELECT tokens.*, feature FROM tokens JOIN token_features USING (token))"""

# Requires a preceding CTE named `texts` and a `doc_freq` column.
IDF = "if(doc_freq >= 2, ln(((SELECT count(*) FROM texts) + 1) / (doc_freq + 1)), 0)"

VECTORS = """
checked AS (
    SELECT *,
        CASE
            WHEN label IS NULL OR NOT isfinite(label) OR label < 0 OR label != floor(label) THEN 'bad_label'
            WHEN indices IS NULL OR weights IS NULL THEN 'no_vector'
            WHEN len(indices) != len(weights) OR len(list_filter(indices, lambda i: i IS NULL)) > 0
                OR len(list_filter(weights, lambda w: w IS NULL)) > 0 THEN 'ragged'
            WHEN len(list_filter(indices, lambda i, place: i < 0 OR i > 262143 OR i >= indices[place + 1])) > 0
                THEN 'bad_index'
            WHEN len(list_filter(weights, lambda w: NOT isfinite(w) OR w < 0)) > 0 THEN 'bad_weight'
            ELSE 'ok'
        END AS status
    FROM term_vectors
),
sound AS (SELECT * FROM checked WHERE status = 'ok')"""

FILINGS = """
starting AS (
    SELECT doc_id, split, category, text, filed_at AS updated_at
    FROM articles WHERE category IS NOT NULL AND text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, split, category ORDER BY row_id DESC) = 1
),
deciding AS (
    SELECT * FROM article_changes
    WHERE category IS NOT NULL AND (change_kind = 'delete' OR (change_kind = 'put' AND text IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY doc_id, split, category ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT * FROM starting ANTI JOIN deciding USING (doc_id, split, category)
    UNION ALL
    SELECT doc_id, split, category, text, changed_at FROM deciding WHERE change_kind = 'put'
)"""

RESULT_LINES = r"""
prediction_files AS (
    SELECT regexp_extract(path, '^run_([0-9]{1,18})/([^/]+)/(?:CV_([0-9]{1,9})/)?[^/._][^/]*\.csv$',
            ['run_id', 'classifier', 'fold']) AS place,
        string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM result_files
),
csv_lines AS (
    SELECT place, if(lines[1] = 'label,prediction', ',', '') || unnest(lines[2:]) AS line
    FROM prediction_files WHERE place.run_id != '' AND lines[1] IN ('class,label,prediction', 'label,prediction')
),
csv_fields AS (
    SELECT place, regexp_extract(line, '^(?:"((?:[^"]|"")*)"|([^",][^,]*)?),([^,"]+|"[^,"]+"),([^,"]+|"[^,"]+")$',
        ['quoted', 'bare', 'label', 'prediction']) AS field
    FROM csv_lines
),
result_lines AS (
    SELECT try_cast(place.run_id AS BIGINT) AS run_id, place.classifier AS classifier,
        try_cast(place.fold AS INTEGER) AS fold,
        nullif(concat(replace(field.quoted, '""', '"'), field.bare), '') AS category,
        trim(field.label, '"')::DOUBLE AS label, trim(field.prediction, '"')::DOUBLE AS prediction
    FROM csv_fields
    WHERE regexp_full_match(field.label, '"?[0-9]+(\.[0-9]+)?"?')
        AND regexp_full_match(field.prediction, '"?[0-9]+(\.[0-9]+)?"?')
)"""
