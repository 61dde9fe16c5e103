"""Byte-level BPE tokenization, implemented as recursive SQL in one embedded DuckDB instance per partition.

Each task splits its texts into words and runs the merge query only on uncached words. No shuffle is needed,
and memory is bounded by the chunk and cache sizes below plus the longest document.
"""

import base64
import heapq
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.batches import chunk_by_weight
from shoplake.llm.corpus import text_or_empty
from shoplake.llm.sequences import expand_spans

# Pre-tokenizes text into words: contractions, letters, digits, other symbols and whitespace. Merges stay within a word.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"

# Letters and digits added after Unicode 16. tiktoken treats them as other symbols when splitting.
RECENT_UNICODE_CHARS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
# Check the single wide range first because it is much faster to test.
_RECENT_UNICODE_PATTERN = re.compile(
    f"[{RECENT_UNICODE_CHARS[0]}-{RECENT_UNICODE_CHARS[-1]}](?<=[{RECENT_UNICODE_CHARS}])"
)
_PLACEHOLDER_CHAR = "\ue000"

BYTES_PER_CHUNK = 4_000_000
TOKENS_PER_CHUNK = 250_000
CACHED_WORDS = 1_000_000
# The query scans a word once per merge. Longer words use an equivalent O(n log n) heap-based algorithm.
MAX_SQL_WORD_LENGTH = 128

# Each row holds a token spanning `start` to `stop` in its word, the next token and the rank of that pair.
# A merge drops the left row and extends the right one, which already stores its next token, so no lookahead is needed.
MERGE_WORDS_SQL = """
WITH RECURSIVE state(word, start, stop, token, next_token, rank, done) AS (
    SELECT word, start, start + 1, token, next_token, merged, false
    FROM symbols LEFT JOIN merges ON pair = token::BIGINT << 32 | next_token
    UNION ALL
    SELECT word, start, stop, token, next_token, merged, done
    FROM (
        SELECT
            word,
            CASE WHEN start = best_stop THEN best_start ELSE start END AS start,
            stop,
            CASE WHEN start = best_stop THEN best_rank ELSE token END AS token,
            CASE WHEN stop = best_start THEN best_rank ELSE next_token END AS next_token,
            best_rank IS NULL AS done
        FROM state JOIN (
            SELECT word, (best >> 32)::INT AS best_rank, (best >> 16 & 65535)::INT AS best_start,
                (best & 65535)::INT AS best_stop
            FROM (
                SELECT word, min((rank::BIGINT << 32) | (start << 16) | stop) AS best
                FROM state WHERE NOT done GROUP BY word
            )
        ) USING (word)
        WHERE start IS DISTINCT FROM best_start
    ) LEFT JOIN merges ON pair = token::BIGINT << 32 | next_token
)
SELECT word, token FROM state WHERE done ORDER BY word, start
"""

# Tokens are stored as one Latin-1 character per byte, since a token may not be valid UTF-8.
JOIN_TOKENS_SQL = """
SELECT document, string_agg(spelling, '' ORDER BY place) AS spelling
FROM token_rows JOIN spellings USING (token)
GROUP BY document
"""


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token ID), and the pattern that splits text into words."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file with one base64 token and its rank per line. Defaults to `RANK_FILE` in `$TOKENIZER_DIR`."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            pattern,
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` into `token_ids`, replacing any column of that name. Special tokens are treated as plain text.

    Within a word, the leftmost lowest-rank pair is merged until none remain; words in the vocabulary are not split.
    Each row is encoded independently, regardless of its ID or length. Null and empty texts produce no tokens.
    """
    return docs.withColumn(
        "token_ids",
        _make_tokenizer_udf(_Encoder, vocabulary, "array<int>")(text_or_empty()),
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any column of that name.

    A null array decodes to empty bytes. Null and out-of-vocabulary IDs are skipped.
    """
    token_ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    return docs.withColumn(
        "decoded", _make_tokenizer_udf(_Decoder, vocabulary, "binary")(token_ids)
    )


def _make_tokenizer_udf(
    codec_class: type, vocabulary: Vocabulary, return_type: str
) -> Callable[[Column], Column]:
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(
            duckdb.connect(config={"threads": 1, "temp_directory": ""})
        ) as database:
            codec = codec_class(database, vocabulary)
            for batch in batches:
                yield from map(codec.convert, codec.slices(batch))

    # Mark as nondeterministic so the optimizer does not duplicate the call in every expression that uses its result.
    return F.arrow_udf(convert, return_type).asNondeterministic()


def _iter_slices(column: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    for row_indices in chunk_by_weight(
        range(len(column)), sizes.to_pylist().__getitem__, limit
    ):
        yield column.slice(row_indices[0], len(row_indices))


def _to_list_array(sizes: Sequence[int], values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes, dtype=np.int64)), values
    )


class _Encoder:
    """Per-task BPE encoder with a merge table and a word-to-tokens cache."""

    def __init__(self, database: duckdb.DuckDBPyConnection, vocabulary: Vocabulary):
        self._database = database
        self._ranks = vocabulary.ranks
        self._pattern = regex.compile(vocabulary.pattern)
        self._byte_tokens = np.array(
            [self._ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._words = pa.array(list(self._ranks), pa.binary())
        self._tokens = _to_list_array(
            [1] * len(self._ranks), pa.array(self._ranks.values(), pa.int32())
        )
        merges = np.array(list(self._merges()), np.int64).reshape(-1, 2)
        database.from_arrow(
            pa.table({"pair": merges[:, 0], "merged": merges[:, 1].astype(np.int32)})
        ).create("merges")

    def slices(self, texts: pa.Array) -> Iterator[pa.Array]:
        return _iter_slices(texts, pc.binary_length(texts), BYTES_PER_CHUNK)

    def convert(self, texts: pa.Array) -> pa.Array:
        words_per_text = [
            pa.array(self._split(text.as_py()), pa.binary()) for text in texts
        ]
        words = pa.concat_arrays(words_per_text).dictionary_encode()
        tokens = self._tokens_of(words.dictionary).take(words.indices)
        word_offsets = np.append(0, np.cumsum(list(map(len, words_per_text))))
        return pa.ListArray.from_arrays(
            tokens.offsets.take(word_offsets), tokens.values
        )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _RECENT_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(
                _RECENT_UNICODE_PATTERN.sub(_PLACEHOLDER_CHAR, text)
            )
        ]

    def _merges(self) -> Iterator[tuple[int, int]]:
        for token, rank in self._ranks.items():
            for boundary in range(1, len(token)):
                if token[:boundary] in self._ranks and token[boundary:] in self._ranks:
                    yield self._ranks[token[:boundary]] << 32 | self._ranks[
                        token[boundary:]
                    ], rank

    def _tokens_of(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > len(self._ranks) + CACHED_WORDS:
            self._words, self._tokens = (
                self._words[: len(self._ranks)],
                self._tokens[: len(self._ranks)],
            )
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_short = pc.binary_length(words).to_numpy() <= MAX_SQL_WORD_LENGTH
        for mask, merge in (is_short, self._merge_in_database), (
            ~is_short,
            self._merge_long,
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            if len(cache_misses):
                cache_indices[cache_misses] = len(self._words) + np.arange(
                    len(cache_misses)
                )
                self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
                self._tokens = pa.concat_arrays(
                    [self._tokens, merge(words.take(cache_misses).to_pylist())]
                )
        return self._tokens.take(cache_indices)

    def _merge_in_database(self, words: list[bytes]) -> pa.ListArray:
        sizes = np.fromiter(map(len, words), np.int32, len(words))
        tokens = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        starts = expand_spans(np.zeros_like(sizes), sizes).astype(np.int32)
        symbols = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
            "start": starts,
            "token": tokens,
            "next_token": pa.array(np.roll(tokens, -1), mask=np.roll(starts, -1) == 0),
        }
        merged = (
            self._database.register("symbols", pa.table(symbols))
            .sql(MERGE_WORDS_SQL)
            .fetchnumpy()
        )
        return _to_list_array(np.bincount(merged["word"]), merged["token"])

    def _merge_long(self, words: list[bytes]) -> pa.ListArray:
        return pa.array(
            [_merge_by_heap(word, self._ranks) for word in words], pa.list_(pa.int32())
        )


def _merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    stops = {start: start + 1 for start in range(len(word))}
    starts = {stop: start for start, stop in stops.items()}

    def iter_merge_candidates(
        boundaries: Iterable[int],
    ) -> Iterator[tuple[int, int, int, int]]:
        for boundary in boundaries:
            if (
                0 < boundary < len(word)
                and (pair := word[starts[boundary] : stops[boundary]]) in ranks
            ):
                yield ranks[pair], starts[boundary], boundary, stops[boundary]

    heap = sorted(iter_merge_candidates(stops))
    while heap:
        _, start, boundary, stop = heapq.heappop(heap)
        if stops.get(start) == boundary and stops.get(boundary) == stop:
            del stops[boundary], starts[boundary]
            stops[start], starts[stop] = stop, start
            for candidate in iter_merge_candidates((start, stop)):
                heapq.heappush(heap, candidate)
    return [ranks[word[start:stop]] for start, stop in stops.items()]


class _Decoder:
    """Per-task BPE decoder with a lookup table from token ID to Latin-1 token string."""

    def __init__(self, database: duckdb.DuckDBPyConnection, vocabulary: Vocabulary):
        self._database = database
        token_ids = pa.array(vocabulary.ranks.values(), pa.int32())
        token_strings = [token.decode("latin-1") for token in vocabulary.ranks]
        database.from_arrow(
            pa.table({"token": token_ids, "spelling": token_strings})
        ).create("spellings")

    def slices(self, token_ids: pa.ListArray) -> Iterator[pa.Array]:
        return _iter_slices(token_ids, token_ids.value_lengths(), TOKENS_PER_CHUNK)

    def convert(self, token_ids: pa.ListArray) -> pa.Array:
        tokens = token_ids.flatten()
        doc_indices = np.repeat(
            np.arange(len(token_ids), dtype=np.int32),
            token_ids.value_lengths().to_numpy(),
        )
        rows = pa.table(
            {
                "document": doc_indices,
                "place": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
        )
        decoded = dict(
            self._database.register("token_rows", rows).sql(JOIN_TOKENS_SQL).fetchall()
        )
        return pa.array(
            [
                decoded.get(doc_index, "").encode("latin-1")
                for doc_index in range(len(token_ids))
            ],
            pa.binary(),
        )
