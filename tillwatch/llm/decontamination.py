"""Detect and remove benchmark contamination in training text.

A generalised suffix automaton is built from the normalised words of the benchmark items, and each document
is scanned against it. A match counts once it reaches a minimum length or covers enough of its item. The
corpus is scanned once, without a shuffle. A benchmark too large for one automaton is partitioned, with one
corpus scan per partition.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    md5,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from tillwatch.functions import get_unique_column_name
from tillwatch.llm.batches import make_text_udf
from tillwatch.llm.frames import LookupTable, with_struct_fields
from tillwatch.llm.suffix_automaton import SuffixAutomaton
from tillwatch.llm.words import Words, byte_class, splitmix64
from tillwatch.sources.scratch import ScratchTable

# Word characters are ASCII letters, digits and all non-ASCII characters.
_WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_PAIR_FLAGS_PER_WORD = 16

_MATCH_SCHEMA = """
    n_words long, n_hit long, item_ids array<string>,
    hit_spans array<struct<start: long, end: long>>, trimmed_text string"""

Span = tuple[int, int]


@dataclass(frozen=True)
class MatchLimits:
    """Match thresholds: at least ``length`` words, or at least the fraction ``coverage`` of the item.

    Each automaton indexes about ``part_bytes`` of benchmark text and uses 100 times that in memory.
    """

    length: int = 10
    coverage: float = 1.0
    part_bytes: int = 2**21

    def window(self, item_word_count: int) -> int:
        return max(min(self.length, math.ceil(self.coverage * item_word_count)), 1)


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), _WORD_BYTES)


class _BenchmarkMatcher:
    """Matches batches of texts against the suffix automaton of one benchmark partition."""

    def __init__(self, items: pa.Table, limits: MatchLimits):
        words = _tokenize(items["text"].combine_chunks())
        windows = [limits.window(count) for count in words.counts.tolist()]
        sequences = [
            word_ids.tolist() for word_ids in np.split(words.ids, words.offsets[1:-1])
        ]
        self._automaton = SuffixAutomaton(
            list(zip(items["item_id"].to_pylist(), sequences, windows))
        )
        self._vocabulary = words.vocabulary
        # The last entry represents all out-of-vocabulary words.
        self._narrowest_window = np.full(
            len(words.vocabulary) + 1, np.iinfo(np.int32).max
        )
        np.minimum.at(
            self._narrowest_window, words.ids, np.array(windows, int)[words.text_of]
        )
        self._is_item_pair = np.zeros(_PAIR_FLAGS_PER_WORD * len(words) + 1, bool)
        self._is_item_pair[self._pair_hashes(words.ids)] = True

    def _pair_hashes(self, word_ids: np.ndarray) -> np.ndarray:
        bigrams = (word_ids[:-1].astype(np.int64) << 32) | word_ids[1:]
        return (splitmix64(bigrams) % np.uint64(len(self._is_item_pair))).view(np.int64)

    def _stretches(
        self, word_ids: np.ndarray, text_offsets: np.ndarray
    ) -> Iterable[Span]:
        """Return the candidate word spans that could contain a match.

        The automaton resets to its start state at any bigram that occurs in no benchmark item. These
        boundaries are computed for the whole batch at once, and spans too short to match are skipped.
        """
        is_boundary = np.ones(len(word_ids) + 1, bool)
        is_boundary[1:-1] = ~self._is_item_pair[self._pair_hashes(word_ids)]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_long_enough = np.diff(boundaries) >= np.minimum.reduceat(
            self._narrowest_window[word_ids], boundaries[:-1]
        )
        return zip(
            boundaries[:-1][is_long_enough].tolist(),
            boundaries[1:][is_long_enough].tolist(),
        )

    def matches(self, words: Words) -> Iterator[tuple[int, Span, list]]:
        """Yield the text index, the word span within that text and the item ids for each match."""
        vocab_ids = pc.index_in(words.vocabulary, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        word_ids = vocab_ids.to_numpy()[words.ids]
        for span_start, span_end in self._stretches(word_ids, words.offsets):
            text_idx = int(words.text_of[span_start])
            offset = span_start - int(words.offsets[text_idx])
            for start, end, item_ids in self._automaton.occurrences(
                word_ids[span_start:span_end].tolist()
            ):
                yield text_idx, (start + offset, end + offset), item_ids


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: str, spans: list[Span], words: Words, text_idx: int) -> str:
    """Replace each word span in ``text`` with a newline. ``text_idx`` is the text's index in the batch."""
    starts, ends = np.transpose(spans) + words.offsets[text_idx]
    byte_starts = words.starts[starts] - words.text_offsets[text_idx]
    byte_ends = words.ends[ends - 1] - words.text_offsets[text_idx]
    encoded = text.encode()
    return "\n".join(
        encoded[start:end].decode()
        for start, end in zip([0, *byte_ends], [*byte_starts, len(encoded)])
    )


def _find_matches(
    matcher: _BenchmarkMatcher,
    text: Column | str,
    known_spans: Column,
    known_items: Column,
) -> Column:
    """Return a struct column of matches in ``text``, merged with those from earlier benchmark partitions."""

    def match_batch(
        texts: pa.Array, prior_spans: pa.Array, prior_item_ids: pa.Array
    ) -> dict:
        words = _tokenize(texts)
        spans = defaultdict(list)
        item_ids = defaultdict(set)
        for text_idx in pc.indices_nonzero(prior_spans.is_valid()).to_pylist():
            spans[text_idx] = [
                (span["start"], span["end"]) for span in prior_spans[text_idx].as_py()
            ]
            item_ids[text_idx] = set(prior_item_ids[text_idx].as_py())
        for text_idx, span, matched_ids in matcher.matches(words):
            spans[text_idx].append(span)
            item_ids[text_idx].update(matched_ids)

        defaults = {"n_hit": 0, "item_ids": [], "hit_spans": [], "trimmed_text": None}
        results = {name: [value] * len(texts) for name, value in defaults.items()}
        for text_idx in spans:
            results["hit_spans"][text_idx] = hit_spans = _merge_spans(spans[text_idx])
            results["n_hit"][text_idx] = sum(end - start for start, end in hit_spans)
            results["item_ids"][text_idx] = sorted(item_ids[text_idx] - {None})
            results["trimmed_text"][text_idx] = _remove_spans(
                texts[text_idx].as_py(), hit_spans, words, text_idx
            )
        return results | {"n_words": words.counts}

    return make_text_udf(match_batch, _MATCH_SCHEMA)(text, known_spans, known_items)


def _partition_benchmark(benchmark: DataFrame, partition_bytes: int) -> list[DataFrame]:
    """Hash-partition the benchmark items into partitions of about ``partition_bytes`` and deduplicate each."""
    items = benchmark.select(col("item_id").cast("string"), "text").filter("text != ''")
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_partitions = math.ceil(total_bytes / partition_bytes)
    partition_id = pmod(xxhash64("item_id", "text"), lit(n_partitions))
    return [items.filter(partition_id == i).distinct() for i in range(n_partitions)]


def _build_match_lookup(
    texts: DataFrame, partitions: list[DataFrame], limits: MatchLimits
) -> LookupTable:
    """Build a lookup of spans and item ids matched across ``partitions``, keyed by each matching text's hash."""
    with ExitStack() as stack:
        match_dfs = []
        for partition in partitions:
            matches = _find_matches(
                _BenchmarkMatcher(partition.toArrow(), limits),
                "text",
                *_null_match_columns()
            )
            matched_df = with_struct_fields(texts.toDF("text"), matches).filter(
                "n_hit > 0"
            )
            spans_df = matched_df.select(
                md5("text").alias("digest"), "hit_spans", "item_ids"
            ).distinct()
            match_dfs.append(
                stack.enter_context(ScratchTable(spans_df, "part-hits")).rows
            )
        agg_exprs = [
            flatten(collect_list(name)).alias(name)
            for name in ("hit_spans", "item_ids")
        ]
        extra_bytes = (
            40 * size("hit_spans")
            + 16 * size("item_ids")
            + octet_length(concat_ws("", "item_ids"))
        )
        return LookupTable(
            reduce(DataFrame.union, match_dfs).groupBy("digest").agg(*agg_exprs),
            "hits",
            extra_bytes,
        )


def _null_match_columns() -> list[Column]:
    return [lit(None).cast("array<string>")] * 2


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits,
    output_col: str,
    text: Column | str = "text",
) -> DataFrame:
    *prior_partitions, last_partition = _partition_benchmark(
        benchmark, limits.part_bytes
    )
    prior_matches = _null_match_columns()
    if prior_partitions:
        docs = _build_match_lookup(docs.select(text), prior_partitions, limits).attach(
            docs, md5(text), output_col, spread_by="doc_id"
        )
        prior_matches = [col(output_col)["hit_spans"], col(output_col)["item_ids"]]
    return docs.withColumn(
        output_col,
        _find_matches(
            _BenchmarkMatcher(last_partition.toArrow(), limits), text, *prior_matches
        ),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, limits: MatchLimits = MatchLimits()
) -> DataFrame:
    """Add columns to ``docs`` describing the overlap between each full ``text`` and ``benchmark``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are split on non-alphanumeric ASCII
    characters, and matching is case-insensitive for ASCII letters only.

    - ``n_words`` and ``n_hit``: the total and matched word counts.
    - ``item_ids``: the distinct matched item ids, as sorted strings. Items with a null id match but aren't listed.
    - ``hit_spans``: the spans of matched words, zero-based and end-exclusive.
    - ``trimmed_text``: the text with each span replaced by a newline; null if nothing matches.

    Null or empty texts and items have no words and match nothing. Duplicate rows get identical results.
    """
    matches_col = get_unique_column_name(docs, "findings")
    return with_struct_fields(
        _with_matches(docs, benchmark, limits, matches_col), col(matches_col)
    ).drop(matches_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits = MatchLimits(),
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove matched spans from ``docs`` and drop rows whose matched word fraction exceeds ``max_hit_share``.

    Removing a span can create a new match from the surrounding words, so trimmed texts are rescanned and dropped
    if they still match. Clean rows, including null and empty texts, are unchanged. Duplicate rows are treated
    identically. ``n_chars`` is updated if present, and all other columns are preserved. An empty benchmark
    removes nothing.
    """
    matches_col = get_unique_column_name(docs, "findings")
    matches = col(matches_col)
    scanned_df = _with_matches(docs, benchmark, limits, matches_col)
    filtered_df = scanned_df.filter(
        matches["n_hit"] <= max_hit_share * matches["n_words"]
    )
    if max_hit_share:
        rescan_col = get_unique_column_name(filtered_df, "again")
        rescanned_df = _with_matches(
            filtered_df, benchmark, limits, rescan_col, matches["trimmed_text"]
        )
        filtered_df = rescanned_df.filter(col(rescan_col)["n_hit"] == 0).drop(
            rescan_col
        )
    updates = {"text": coalesce(matches["trimmed_text"], "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(F.length(matches["trimmed_text"]), "n_chars")
    return filtered_df.withColumns(updates).drop(matches_col)
