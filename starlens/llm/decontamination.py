"""Detect and remove benchmark contamination using a generalised suffix automaton of the test items.

The automaton is broadcast and each document's words are streamed through it to find the longest
match ending at every word. A match counts once it reaches the word threshold or covers enough of
an item. The shortest qualifying n-gram of an item is called a *window*.
"""

import math
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm import arrays
from starlens.llm.arrays import RaggedArray, WordBatch
from starlens.llm.suffix_automaton import ROOT, SuffixAutomaton
from starlens.llm.tasks import (
    document_join_key,
    checkpoint_to_storage,
    share,
    sanitize_utf8,
    with_computed_columns,
    columns_except,
)
from starlens.operators.reshape import union_all

# Replaces a removed span. It counts as a word, so the surrounding words cannot form a new window.
REMOVAL_MARKER = "[…]"

_UNKNOWN = -1
_MATCH_TYPE = (
    "struct<ranges: array<array<long>>, item_ids: array<string>, longest: long>"
)
_OUTPUT_TYPES = {
    "n_words": "long",
    "n_hit": "long",
    "longest_match": "long",
    "item_ids": "array<string>",
    "spans": "array<struct<start: long, end: long>>",
    "cut_text": "string",
}


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum match length: ``words`` consecutive words or ``item_coverage`` of an item's words."""

    words: int = 10
    item_coverage: float = 1.0

    def window(self, item_length: int) -> int:
        return max(1, min(self.words, math.ceil(self.item_coverage * item_length)))


@dataclass
class _Match:
    """Overlap between one text and the benchmark. ``ranges`` are half-open word offsets."""

    ranges: list[list[int]] = field(default_factory=list)
    item_ids: list[str] = field(default_factory=list)
    longest: int = 0


def _tokenize(texts: pa.Array) -> WordBatch:
    return arrays.split_words(pc.ascii_lower(texts), arrays.ALPHANUMERIC)


def _merge_ranges(ranges: Iterable[Sequence[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(map(tuple, ranges)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class _Matcher:
    """Suffix automaton over benchmark items, with an index of the windows ending in each state."""

    def __init__(self, items: pa.Table, thresholds: MatchThresholds):
        words = _tokenize(items["text"].combine_chunks())
        self._item_ids = np.array(items["item_id"].to_pylist(), object)
        self._symbols = {word: symbol for symbol, word in enumerate(words.vocabulary)}
        self._automaton = SuffixAutomaton(row.tolist() for row in words.codes)
        widths = np.array(
            [thresholds.window(size) for size in words.codes.lengths], np.int32
        )
        self._index_windows(words.codes, widths)

        # The extra last entry is for out-of-vocabulary words.
        self._shortest_window = np.full(
            len(self._symbols) + 1, np.iinfo(np.int32).max, np.int32
        )
        np.minimum.at(
            self._shortest_window, words.codes.values, widths[words.codes.owners()]
        )
        edges = self._automaton.moves
        bigrams = [
            (first, second)
            for first, state in edges(ROOT)
            for second, _ in edges(state)
        ]
        self._pairs = pd.Index(
            self._pair_keys(*np.array(bigrams, np.int64).reshape(-1, 2).T)
        )

    def _index_windows(self, items: RaggedArray, widths: np.ndarray) -> None:
        """Assign an id to each distinct (state, width) window and record which items contain it."""
        automaton, entries = self._automaton, array("i")
        for item_idx, (sequence, width) in enumerate(zip(items, widths.tolist())):
            state = ROOT
            for prefix_length, symbol in enumerate(sequence.tolist(), start=1):
                state = automaton.step(state, symbol)
                while automaton.lengths[automaton.links[state]] >= width:
                    state = automaton.links[state]
                if prefix_length >= width:
                    entries.extend((state, width, item_idx))
        states, widths, item_indices = np.unique(
            np.array(entries).reshape(-1, 3), axis=0
        ).T
        run_starts = np.flatnonzero(
            arrays.is_run_start(states) | arrays.is_run_start(widths)
        )
        self._holders = RaggedArray(
            item_indices.copy(), np.append(run_starts, len(item_indices))
        )
        self._widths = array("i", widths[run_starts])
        offsets = states[run_starts].searchsorted(np.arange(len(automaton.links) + 1))
        self._first_window = array("i", offsets)

        # Map each state to the nearest state with windows on its suffix-link path, itself included.
        self._nearest_marked = nearest = array("i", range(len(automaton.links)))
        for state in np.argsort(automaton.lengths)[1:].tolist():
            if self._first_window[state] == self._first_window[state + 1]:
                nearest[state] = nearest[automaton.links[state]]

    def _pair_keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * (len(self._symbols) + 1) + second

    def match(self, words: WordBatch) -> dict[int, _Match]:
        """Return a match for each text in the batch that contains a window, keyed by row index."""
        vocab_symbols = (self._symbols.get(word, _UNKNOWN) for word in words.vocabulary)
        symbols = words.mapped(
            np.fromiter(vocab_symbols, np.int64, len(words.vocabulary))
        )
        matches: dict[int, _Match] = defaultdict(_Match)
        windows_by_row: dict[int, set[int]] = defaultdict(set)
        for row, start, segment in self._stretches(symbols):
            for end, (state, length) in enumerate(
                self._automaton.walk(segment), start=start + 1
            ):
                if self._nearest_marked[state] and (
                    windows := self._ending(state, length)
                ):
                    windows_by_row[row].update(windows)
                    matches[row].ranges.append(
                        [end - max(self._widths[w] for w in windows), end]
                    )
                    matches[row].longest = max(matches[row].longest, length)
        for row, match in matches.items():
            match.ranges = _merge_ranges(match.ranges)
            item_indices = np.concatenate(
                [self._holders[window] for window in windows_by_row[row]]
            )
            match.item_ids = self._item_ids[arrays.distinct(item_indices)].tolist()
        return dict(matches)

    def _stretches(self, symbols: RaggedArray) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the row index, offset and symbols of each segment that could contain a window.

        A match cannot span a bigram that occurs in no item, so the automaton restarts there. Most
        resulting segments are shorter than any window containing their words and are skipped.
        """
        values = symbols.values
        is_boundary = np.ones(len(values) + 1, bool)
        is_boundary[1:-1] = (
            self._pairs.get_indexer(self._pair_keys(values[:-1], values[1:])) < 0
        )
        is_boundary[symbols.offsets] = True
        segments = RaggedArray(values, np.flatnonzero(is_boundary))
        min_lengths = np.minimum.reduceat(
            self._shortest_window[values], segments.offsets[:-1]
        )
        for segment_idx in np.flatnonzero(segments.lengths >= min_lengths).tolist():
            start = segments.offsets[segment_idx]
            row = int(symbols.offsets.searchsorted(start, "right")) - 1
            yield row, int(start - symbols.offsets[row]), segments[segment_idx].tolist()

    def _ending(self, state: int, match_length: int) -> list[int]:
        """Return the ids of all windows that are a suffix of the current match."""
        windows = []
        while (state := self._nearest_marked[state]) != ROOT:
            state_windows = range(
                self._first_window[state], self._first_window[state + 1]
            )
            windows += [
                window
                for window in state_windows
                if self._widths[window] <= match_length
            ]
            state = self._automaton.links[state]
        return windows


def _compute_match_outputs(matcher: _Matcher, batch: pa.StructArray) -> Sequence:
    """Compute the output columns for a batch, merging in matches from earlier benchmark shards."""
    texts = batch.field("text")
    prior_matches = batch.field("earlier")
    words = _tokenize(texts)
    row_matches = defaultdict(
        list, {row: [match] for row, match in matcher.match(words).items()}
    )
    for row in pc.indices_nonzero(prior_matches.is_valid()).to_pylist():
        row_matches[row] += [_Match(**match) for match in prior_matches[row].as_py()]
    results = [(0, 0, [], [], None)] * len(texts)
    for row, matches in row_matches.items():
        ranges = _merge_ranges(
            word_range for match in matches for word_range in match.ranges
        )
        spans, text = words.spans(row, ranges), texts[row].as_py()
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        results[row] = (
            sum(end - start for start, end in ranges),
            max(match.longest for match in matches),
            sorted({item_id for match in matches for item_id in match.item_ids}),
            spans,
            REMOVAL_MARKER.join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            ),
        )
    return words.codes.lengths, *zip(*results)


def _materialize_matches(docs: DataFrame, matcher: _Matcher) -> DataFrame:
    """Checkpoint the few matching documents so that the broadcast automaton can be released."""
    matcher_bc = share(docs.sparkSession, matcher)

    def match_batch(texts: pa.Array) -> Sequence:
        matches = matcher_bc.value.match(_tokenize(texts))
        return [
            [
                vars(matches[row]) if row in matches else None
                for row in range(len(texts))
            ]
        ]

    texts = docs.select(document_join_key().alias("document"), "text")
    matched_docs = checkpoint_to_storage(
        with_computed_columns(texts, match_batch, f"found {_MATCH_TYPE}")
        .drop("text")
        .dropna()
    )
    matcher_bc.destroy()
    return matched_docs


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    automaton_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text`` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``n_hit`` counts how many of the ``n_words`` fall in a matched window, and ``spans`` locates
    them as half-open code point ranges. ``item_ids`` lists the matched items, sorted as strings,
    and ``longest_match`` is the longest run of words those matches share with a single item.
    ``cut_text`` is the text with each span replaced by ``REMOVAL_MARKER``, or null if there are no
    spans. A null text has no words. Items without words match nothing, null item ids become
    ``""``, and duplicate ids are reported once.

    Each automaton indexes about ``automaton_bytes`` of item text. It uses roughly 10 times that
    much memory on a worker, and 80 times during construction. Larger benchmarks are split into
    shards, which costs one scan per shard and gives the same result.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), sanitize_utf8().alias("text")
    ).dropna()
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_shards = n_bytes // automaton_bytes + 1

    def build_matcher(shard: int) -> _Matcher:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
        )
        return _Matcher(shard_items.distinct().toArrow(), thresholds)

    keyed_docs = docs.select(
        F.struct(*columns_except(docs, _OUTPUT_TYPES)).alias("row"),
        document_join_key().alias("document"),
        F.lit(None).cast(f"array<{_MATCH_TYPE}>").alias("earlier"),
    )
    if n_shards > 1:
        matches = union_all(
            _materialize_matches(docs, build_matcher(i)) for i in range(1, n_shards)
        )
        prior_matches = matches.groupBy("document").agg(
            F.collect_set("found").alias("earlier")
        )
        keyed_docs = keyed_docs.drop("earlier").join(prior_matches, "document", "left")
    matcher_bc = share(docs.sparkSession, build_matcher(0))
    return with_computed_columns(
        keyed_docs,
        lambda batch: _compute_match_outputs(matcher_bc.value, batch),
        ", ".join(f"{name} {dtype}" for name, dtype in _OUTPUT_TYPES.items()),
        F.struct(sanitize_utf8("row.text").alias("text"), "earlier"),
    ).select("row.*", *_OUTPUT_TYPES)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Remove the spans found by ``find_contamination`` from ``text``, keeping the other columns.

    A document is dropped if more than ``max_hit_ratio`` of its words are contaminated. Documents
    without a match, including null and empty ones, are left unchanged.
    """
    return (
        find_contamination(docs, benchmark, thresholds)
        .where(F.col("n_hit") <= max_hit_ratio * F.col("n_words"))
        .withColumn("text", F.coalesce("cut_text", "text"))
        .drop("cut_text")
    )
