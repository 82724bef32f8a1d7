"""Extract the main text of web pages by removing each host's template.

A host's pages are tokenised and concatenated, and a suffix array finds long substrings shared by many
distinct pages. Matching text is removed and the unique runs are kept. Non-repeating boilerplate, such as
reader comments or the menu of a single-page host, is then removed based on its markup.

A large host spans several bins. A substring that occurs on a given fraction of its pages must reach that
fraction in at least one bin, so per-bin suffix arrays generate candidates, which are then counted host-wide.
These two steps use only as many bins as the host's distinct pages need; duplicates are spread over more
bins for removal. Candidate generation, counting and removal all reuse a single shuffle of the pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    octet_length,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from touchcredit.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    distinct,
    mark_run_starts,
    combine_hashes,
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
    split_text_batches,
    hash_windows,
)
from touchcredit.llm.bins import HashBins
from touchcredit.llm.columns import text_or_empty, url_host
from touchcredit.llm.markup import ARTICLE, FURNITURE, parse_blocks

BIN_BYTES = 4 << 20
# Approximate minimum pages per bin, regardless of page size, so that a template repeats within a bin.
MIN_BIN_PAGES = 40
# The host key, the bin count for its distinct pages, and the bin count for all of its rows.
HOST_COLUMNS = ("host", "parts", "row_parts")


@dataclass(frozen=True)
class TemplateCriteria:
    """Thresholds for classifying repeated text as part of a host's template.

    A run of `min_words` words, or an entire shorter block, must occur on at least `share` of the host's
    distinct pages and on at least `min_pages` of them (both pages, for a two-page host). The two `article_`
    thresholds apply inside article markup, where quotations and syndicated passages also repeat.
    """

    min_words: int = 8
    share: float = 0.1
    min_pages: int = 3
    article_share: float = 0.6
    article_min_pages: int = 6


def extract_main_text(
    pages: DataFrame,
    criteria: TemplateCriteria = TemplateCriteria(),
    bin_bytes: int = BIN_BYTES,
) -> DataFrame:
    """Extract the main text from each (`page_id`, `url`, `html`) row.

    Returns `page_id`, `url`, `text`, `n_template_words` and `n_marked_words`. The text has one line per
    block, with character references decoded and whitespace collapsed. The two counts are the words removed
    by template matching and by the subsequent markup filter, respectively.

    Null or empty HTML produces empty text, and long pages are not truncated. Pages without a host share no
    template. Duplicate rows each produce an output row but count as one page. A page whose entire body
    appears elsewhere is treated as a duplicate rather than a template and keeps its body. Empty input
    returns an empty result.
    """
    hostname = url_host(col("url").cast("string"))
    html = text_or_empty("html")
    host = xxhash64(hostname, when(hostname == "", html)).alias("host")
    weight = (
        least(octet_length(html) + 256, lit(bin_bytes // MIN_BIN_PAGES))
        .cast("long")
        .alias("weight")
    )
    raw_pages = pages.select(
        "page_id", col("url").cast("string"), host, weight, html.alias("text")
    )
    id_schema = raw_pages.select("page_id", "url").schema.toDDL()
    bins = HashBins.plan(raw_pages, "host", col("weight"), bin_bytes)
    pages_by_bin = (
        _assign_bins(raw_pages, bins, bin_bytes).repartition("bin").groupBy("bin")
    )

    candidate_schema = "host long, parts long, row_parts long, window long"
    candidates = pages_by_bin.applyInArrow(
        lambda bin_pages: _find_candidate_windows(bin_pages, criteria), candidate_schema
    )
    window_counts = pages_by_bin.cogroup(
        bins.to_all_parts(candidates.distinct()).groupBy("bin")
    ).applyInArrow(
        lambda bin_pages, windows: _count_window_pages(
            bin_pages, windows, criteria.min_words
        ),
        f"{candidate_schema}, pages long, host_pages long",
    )
    template_windows = bins.to_all_parts(
        _select_template_windows(window_counts, criteria).withColumnRenamed(
            "row_parts", "parts"
        )
    )
    return pages_by_bin.cogroup(template_windows.groupBy("bin")).applyInArrow(
        lambda bin_pages, windows: _remove_boilerplate(
            bin_pages, windows, criteria.min_words
        ),
        f"{id_schema}, text string, n_template_words long, n_marked_words long",
    )


def find_repeated_suffixes(
    tokens: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and suffix array interval ids of suffixes that share their first `depth` tokens.

    Suffixes are sorted by prefix doubling, up to `depth` tokens. Singleton intervals cannot start a
    repeat, so they are pruned at each iteration.
    """
    suffixes = np.arange(len(tokens))
    keys = tokens
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        run_starts = mark_run_starts(keys[order])
        is_repeated = (
            ~(run_starts & np.append(run_starts[1:], True))
            if len(run_starts)
            else run_starts
        )
        suffixes = suffixes[order][is_repeated]
        intervals = np.cumsum(run_starts[is_repeated]) - 1
        if prefix_length >= depth:
            return suffixes, intervals
        step = min(prefix_length, depth - prefix_length)
        ranks = np.full(len(tokens) + step, -1)
        ranks[suffixes] = intervals
        suffixes = suffixes[ranks[suffixes + step] >= 0]
        keys = ranks[suffixes] * len(tokens) + ranks[suffixes + step]
        prefix_length = prefix_length + step


class _TokenStream:
    """The concatenated words of a bin's pages. Each block is padded to `width` and followed by a separator."""

    def __init__(self, pages: pa.Table, width: int):
        self.width = width
        self.hosts = pages["host"].to_numpy()
        self.blocks = pc.list_flatten(pages["blocks"]).combine_chunks()
        self.blocks_per_page = list_lengths(pages["blocks"])
        self.words = TokenizedTexts.of(self.blocks)
        padded_lengths = np.maximum(self.words.per_text, width) + 1
        block_starts = lengths_to_offsets(padded_lengths)[:-1]
        self.word_positions = concat_ranges(block_starts, self.words.per_text)
        self.separators = block_starts + padded_lengths - 1
        self.window_starts = concat_ranges(block_starts, padded_lengths - width)
        self.page_at = np.repeat(
            lengths_to_segment_ids(self.blocks_per_page), padded_lengths
        )

    def tokens(self) -> np.ndarray:
        """Return token ids that are equal only for the same word, or padding, on the same host."""
        padding_id = len(self.words.vocabulary)
        tokens = np.full(len(self.page_at), padding_id)
        tokens[self.word_positions] = self.words.codes
        tokens += np.unique(self.hosts, return_inverse=True)[1][self.page_at] * (
            padding_id + 1
        )
        tokens[self.separators] = -1 - self.separators
        return tokens

    def fingerprints(self) -> np.ndarray:
        """Hash the host and the next `width` tokens at each position. Hashes are consistent across bins."""
        hashes = np.zeros(len(self.page_at), np.uint64)
        hashes[self.word_positions] = self.words.hashes()
        return combine_hashes(
            hash_windows(hashes, self.width), self.hosts.view(np.uint64)[self.page_at]
        ).view(np.int64)

    def find(self, windows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each match and its row index in `windows`."""
        window_indices = pc.index_in(
            self.fingerprints()[self.window_starts],
            value_set=windows["window"].combine_chunks(),
        )
        return (
            self.window_starts[
                window_indices.is_valid().to_numpy(zero_copy_only=False)
            ],
            window_indices.drop_null().to_numpy(),
        )

    def covered_words(self, starts: np.ndarray) -> np.ndarray:
        covered = np.zeros(len(self.page_at), bool)
        for offset in range(self.width):
            covered[starts + offset] = True
        return covered[self.word_positions]

    def unique_runs(self, covered: np.ndarray) -> np.ndarray:
        """Return each block's text with the covered words removed.

        A short run between two covered spans is treated as a template variable and is also removed.
        """
        texts = self.blocks.to_numpy(zero_copy_only=False).copy()
        covered_counts = sum_segments(covered.astype(np.int64), self.words.per_text)
        offsets = lengths_to_offsets(self.words.per_text)
        fully_covered = (covered_counts > 0) & (covered_counts == self.words.per_text)
        texts[fully_covered] = ""
        for block in np.flatnonzero((covered_counts > 0) & ~fully_covered):
            flagged_words = zip(
                covered[offsets[block] : offsets[block + 1]].tolist(),
                texts[block].split(" "),
            )
            runs = [
                [word for _, word in run if not is_covered]
                for is_covered, run in groupby(flagged_words, itemgetter(0))
            ]
            retained_runs = [
                runs[0],
                *(run for run in runs[1:-1] if len(run) >= self.width),
                runs[-1],
            ]
            texts[block] = " ".join(chain.from_iterable(retained_runs))
        return texts

    def has_own_text(self, covered: np.ndarray) -> np.ndarray:
        """Return a mask of the blocks with no covered words, or with `width` consecutive uncovered words."""
        covered_flags = np.zeros(len(self.page_at), np.int64)
        covered_flags[self.word_positions] = covered
        prefix_sums = lengths_to_offsets(covered_flags)
        uncovered_starts = self.window_starts[
            prefix_sums[self.window_starts + self.width]
            == prefix_sums[self.window_starts]
        ]
        return (
            np.diff(np.searchsorted(uncovered_starts, self.separators), prepend=0) > 0
        )


def _assign_bins(raw_pages: DataFrame, bins: HashBins, bin_bytes: int) -> DataFrame:
    """Parse pages and assign each a `bin`.

    Representative pages (`is_witness`) fill their host's first bins, while duplicates can go to any of its bins.
    Duplicates can differ in markup, so multi-bin hosts need an extra parsing pass to size their distinct pages.
    """
    representatives = _parse_pages(
        raw_pages.join(bins.split, "host", "left_semi")
    ).where("is_witness")
    distinct_pages = representatives.groupBy("host", "draw").agg(
        F.max("weight").alias("weight")
    )
    representative_bins = replace(
        HashBins.plan(distinct_pages, "host", col("weight"), bin_bytes),
        count=bins.count,
    )
    binned = bins.deal(_parse_pages(raw_pages), col("draw")).withColumnsRenamed(
        {"parts": "row_parts", "bin": "row_bin"}
    )
    target_bin = when(col("is_witness"), col("bin")).otherwise(col("row_bin"))
    return (
        representative_bins.deal(binned, col("draw"))
        .withColumn("bin", target_bin)
        .drop("row_bin", "weight")
    )


def _parse_pages(raw_pages: DataFrame) -> DataFrame:
    passthrough_schema = raw_pages.select(
        "page_id", "url", "host", "weight"
    ).schema.toDDL()
    parsed_schema = (
        "blocks array<string>, regions array<byte>, draw long, is_witness boolean"
    )
    return raw_pages.mapInArrow(
        _parse_batches, f"{passthrough_schema}, {parsed_schema}"
    )


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse pages into blocks and compute a salt (`draw`) for bin assignment.

    A page's first occurrence in a task is its representative (`is_witness`) and is co-located with matching
    representatives from other tasks. Later duplicates get different salts to spread them across bins.
    """
    duplicate_counts: dict[int, int] = {}
    for batch in split_text_batches(batches):
        pages, salts, is_representative = (
            [parse_blocks(page) for page in batch["text"].to_pylist()],
            [],
            [],
        )
        for host, blocks in zip(batch["host"].to_pylist(), pages):
            content_hash = xxh3_64_intdigest(
                "\n".join([str(host), *(block.text for block in blocks)]).encode()
            )
            occurrence = duplicate_counts[content_hash] = (
                duplicate_counts.get(content_hash, -1) + 1
            )
            salts.append((content_hash >> 2) + occurrence)
            is_representative.append(occurrence == 0)
        columns = {
            "blocks": pa.array(
                [[block.text for block in blocks] for blocks in pages],
                pa.list_(pa.string()),
            ),
            "regions": pa.array(
                [[block.region for block in blocks] for blocks in pages],
                pa.list_(pa.int8()),
            ),
            "draw": salts,
            "is_witness": is_representative,
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("page_id", "url", "host", "weight")}
            | columns
        )


def _deduplicate_pages(pages: pa.Table) -> pa.Table:
    representatives = pages.filter(pages["is_witness"])
    return representatives.take(
        np.unique(representatives["draw"].to_numpy(), return_index=True)[1]
    )


def _count_host_pages(hosts: np.ndarray, page_hosts: np.ndarray) -> np.ndarray:
    sorted_hosts = np.sort(page_hosts)
    return np.searchsorted(sorted_hosts, hosts, "right") - np.searchsorted(
        sorted_hosts, hosts
    )


def _count_distinct_pages(
    group_ids: np.ndarray, pages: np.ndarray, group_count: int
) -> np.ndarray:
    return np.bincount(
        distinct(group_ids.astype(np.int64) << 32 | pages) >> 32, minlength=group_count
    )


def _find_candidate_windows(pages: pa.Table, criteria: TemplateCriteria) -> pa.Table:
    """Return the windows that occur on at least `criteria.share` of their host's pages in this bin.

    If a single page meets that threshold and its host spans several bins, all of its windows are
    candidates, since they may repeat in the other bins.
    """
    pages = _deduplicate_pages(pages)
    stream = _TokenStream(pages, criteria.min_words)
    suffixes, intervals = find_repeated_suffixes(stream.tokens(), criteria.min_words)
    repeat_starts = suffixes[mark_run_starts(intervals)]
    page_counts = _count_distinct_pages(
        intervals, stream.page_at[suffixes], len(repeat_starts)
    )
    host_page_counts = _count_host_pages(stream.hosts, stream.hosts)
    frequent_starts = repeat_starts[
        page_counts
        >= np.maximum(
            np.floor(criteria.share * host_page_counts[stream.page_at[repeat_starts]]),
            2,
        )
    ]
    emit_all_windows = (pages["parts"].to_numpy() > 1) & (
        1 / host_page_counts >= criteria.share
    )
    starts = np.concatenate(
        [
            frequent_starts,
            stream.window_starts[
                emit_all_windows[stream.page_at[stream.window_starts]]
            ],
        ]
    )
    window_hosts = pages.select(HOST_COLUMNS).take(stream.page_at[starts])
    return window_hosts.append_column("window", pa.array(stream.fingerprints()[starts]))


def _count_window_pages(pages: pa.Table, windows: pa.Table, width: int) -> pa.Table:
    """For each candidate window, count this bin's distinct pages that contain it and the total for its host."""
    stream = _TokenStream(_deduplicate_pages(pages), width)
    positions, window_indices = stream.find(windows)
    counts = {
        "pages": _count_distinct_pages(
            window_indices, stream.page_at[positions], len(windows)
        ),
        "host_pages": _count_host_pages(windows["host"].to_numpy(), stream.hosts),
    }
    return pa.table(
        {name: windows[name] for name in (*HOST_COLUMNS, "window")} | counts
    )


def _select_template_windows(
    window_counts: DataFrame, criteria: TemplateCriteria
) -> DataFrame:
    page_count = F.sum("pages")
    host_page_count = F.sum("host_pages")
    min_pages = greatest(least(host_page_count, lit(criteria.min_pages)), lit(2))
    is_repeated = (page_count / host_page_count >= criteria.share) & (
        page_count >= min_pages
    )
    is_sitewide = (page_count / host_page_count >= criteria.article_share) & (
        page_count >= criteria.article_min_pages
    )
    classified = window_counts.groupBy("host", "row_parts", "window").agg(
        is_repeated.alias("repeated"), is_sitewide.alias("sitewide")
    )
    return classified.where("repeated").drop("repeated")


def _remove_boilerplate(pages: pa.Table, windows: pa.Table, width: int) -> pa.Table:
    stream = _TokenStream(pages, width)
    words_per_block = stream.words.per_text
    blocks_per_page = stream.blocks_per_page
    regions = pc.list_flatten(pages["regions"]).to_numpy()
    positions, window_indices = stream.find(windows)
    is_repeated = stream.covered_words(positions)
    is_sitewide = stream.covered_words(
        positions[windows["sitewide"].to_numpy()[window_indices]]
    )
    in_article = np.repeat(regions == ARTICLE, words_per_block)
    in_body = regions != FURNITURE

    covered = np.where(in_article, is_sitewide, is_repeated)
    # A duplicate page must keep its body even if it differs by a few words, such as a date.
    is_duplicate = (
        sum_segments(
            (stream.has_own_text(covered) & in_body).astype(np.int64), blocks_per_page
        )
        == 0
    )
    in_duplicate_body = np.repeat(
        np.repeat(is_duplicate, blocks_per_page) & in_body, words_per_block
    )
    covered = np.where(in_duplicate_body, is_sitewide & ~in_article, covered)

    texts = stream.unique_runs(covered)
    keep_mask = (texts != "") & in_body
    covered_counts = sum_segments(covered.astype(np.int64), words_per_block)
    lines = to_list_array(
        pa.array(texts[keep_mask], pa.string()),
        sum_segments(keep_mask.astype(np.int64), blocks_per_page),
    )
    output_columns = {
        "text": pc.binary_join(lines, "\n"),
        "n_template_words": sum_segments(covered_counts, blocks_per_page),
        "n_marked_words": sum_segments(
            (words_per_block - covered_counts) * ~in_body, blocks_per_page
        ),
    }
    return pa.table({name: pages[name] for name in ("page_id", "url")} | output_columns)
