"""DuckDB reference SQL for the expected results of the word queries."""

# Split on non-word characters and drop trailing empty tokens, unless the text itself is empty.
_TOKENS_TEMPLATE = r"""
pieces AS (
    SELECT *, regexp_split_to_array(regexp_replace(lower(line), '\W+$', ''), '\W+') AS parts
    FROM ({lines})
    WHERE line = '' OR regexp_matches(lower(line), '\w')
),
tokens AS (
    SELECT * EXCLUDE (line, parts), unnest(parts) AS word,
           unnest(range(len(parts)))::INTEGER AS pos
    FROM pieces
)"""
_LINE_TOKENS = _TOKENS_TEMPLATE.format(
    lines="SELECT seq, ts, rec_value AS line FROM text_lines"
)
_DOCUMENT_TOKENS = _TOKENS_TEMPLATE.format(lines="SELECT text AS line FROM documents")

LINE_TOKENS = f"WITH {_LINE_TOKENS} SELECT seq, pos, word FROM tokens"

LINE_WORD_COUNTS = f"""
WITH {_LINE_TOKENS} SELECT word, count(*) AS occurrences FROM tokens GROUP BY word
"""

DOCUMENT_WORD_COUNTS = f"""
WITH {_DOCUMENT_TOKENS} SELECT word, count(*) AS occurrences FROM tokens GROUP BY word
"""

RUNNING_WORD_COUNTS = f"""
WITH {_LINE_TOKENS}
SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS running_count
FROM tokens
"""

MERGED_WORD_COUNTS = f"""
WITH {_LINE_TOKENS},
dated AS (
    SELECT word,
           timezone('UTC', ts)::DATE
               < (SELECT timezone('UTC', max(ts))::DATE - 6 FROM text_lines) AS earlier
    FROM tokens
)
SELECT word, count(*) FILTER (earlier) AS previous_count,
       count(*) FILTER (NOT earlier) AS added_count, count(*) AS occurrences
FROM dated GROUP BY word
"""

ENCODED_WORD_COUNTS = f"""
SELECT word, occurrences, hex(word) AS key_hex, printf('%016X', occurrences) AS value_hex
FROM ({LINE_WORD_COUNTS})
"""

TOP_WORDS_BY_DAY = f"""
WITH {_LINE_TOKENS},
counts AS (
    SELECT timezone('UTC', ts)::DATE AS utc_day, word, count(*) AS occurrences
    FROM tokens WHERE word <> '' GROUP BY ALL
)
SELECT utc_day,
       row_number() OVER (PARTITION BY utc_day ORDER BY occurrences DESC, word)::INTEGER AS place,
       word, occurrences
FROM counts QUALIFY place <= 20
"""

TRENDING_WORDS = f"""
WITH {_LINE_TOKENS},
windows AS (
    SELECT time_bucket(INTERVAL 6 HOUR, timezone('UTC', ts)) - to_hours(back) AS window_start,
           word, count(*) AS occurrences
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM tokens WHERE word <> '')
    GROUP BY ALL
)
SELECT w.window_start, w.word, w.occurrences, coalesce(p.occurrences, 0) AS previous_occurrences
FROM windows w
LEFT JOIN windows p ON p.word = w.word AND p.window_start = w.window_start - INTERVAL 24 HOUR
WHERE w.occurrences >= 5 AND w.occurrences >= 3 * coalesce(p.occurrences, 0)
"""
