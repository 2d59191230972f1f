"""Detection of benchmark contamination in a corpus. The index is sent to the executors, so documents are not shuffled.

A benchmark too large for one index is split into blocks of bounded size, with one pass over the corpus per block.
"""

import logging
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    inline,
    length,
    make_valid_utf8,
    md5,
    pmod,
    unhex,
    xxhash64,
)

from tablestats.llm.batches import map_column
from tablestats.llm.decontamination.index import ItemIndex, MatchTolerance
from tablestats.llm.expressions import null_to_empty
from tablestats.llm.groups import filter_by_keys
from tablestats.session import materialize, unique_name

# An index of this weight uses at most about 100 MB. An item's weight is its character count plus a fixed key overhead.
BLOCK_WEIGHT = 8_000_000
_ITEM_WEIGHT = 300

_LEAK_COLUMNS = ["item_id", "edits", "first_word", "end_word"]

_log = logging.getLogger(__name__)


def _partition_benchmark(
    benchmark: DataFrame, block_weight: int
) -> Iterator[list[Row]]:
    """Hash-partition the distinct items into blocks of about `block_weight`, yielding at least one block."""
    items = benchmark.select(
        "item_id", make_valid_utf8(null_to_empty("text")).alias("text")
    ).distinct()
    total_weight = items.agg(F.sum(length("text") + _ITEM_WEIGHT)).first()[0] or 1
    num_blocks = -(-total_weight // block_weight)
    for block in range(num_blocks):
        yield items.where(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        ).collect()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return one row for each pair of a row in `docs` and a `benchmark` item (`item_id`, `text`) found in it.

    The output has the `keep` columns, `item_id`, the exact word-level edit distance (`edits`) of the closest passage,
    and its zero-based word offsets `first_word` and `end_word` (exclusive). Ties go to the earliest passage.

    Matching ignores case and punctuation. Null and empty texts on either side never match. Duplicate items are
    reported once, while duplicate documents are reported separately. Items have no maximum length; those shorter
    than `tolerance.min_words` are skipped and their count is logged.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    leaks_col = unique_name("leaks")
    schema = f"{leaks_col} array<struct<item_id: {id_type}, edits: int, first_word: int, end_word: int>>"

    def search_block(items: list[Row]) -> DataFrame:
        ids = [item.item_id for item in items]
        index = ItemIndex([item.text for item in items], tolerance)
        if index.too_short:
            _log.warning(
                "not searching for %d benchmark items of under %d words",
                index.too_short,
                tolerance.min_words,
            )

        def search_batch(texts: pa.Array) -> list:
            return [
                [
                    [(ids[idx], *match) for idx, match in matches.items()]
                    for matches in index.search(texts)
                ]
            ]

        with_leaks = map_column(
            docs, make_valid_utf8(null_to_empty(text)), search_batch, schema, keep
        )
        # Materialize the small result so that this index can be released before the next one is built.
        return materialize(
            with_leaks.drop(*_LEAK_COLUMNS)
            .select("*", inline(leaks_col))
            .drop(leaks_col)
        )

    return reduce(
        DataFrame.union,
        map(search_block, _partition_benchmark(benchmark, block_weight)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by `find_leaks`. All others, including those with null or empty text, are unchanged."""
    digest = unhex(md5(null_to_empty(text)))
    hashed_docs = docs.select(digest.alias("digest"), null_to_empty(text).alias("text"))
    contaminated_digests = (
        find_leaks(hashed_docs, benchmark, tolerance, keep=["digest"])
        .select("digest")
        .distinct()
    )
    return filter_by_keys(docs, [digest], contaminated_digests, "anti")
