"""Exact sums over all lags of a multi-block series, without a pairwise join of blocks.

Each block is Fourier transformed. A shuffle regroups the spectra by frequency band, where block-level lags
become a convolution along the block axis. Total cost is O(n log n), with about one block in memory per task.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from tablestats.operators.ordering import GroupOrdering, descending, running_sum
from tablestats.operators.ranking import get_first_row_per_group
from tablestats.operators.regression.blocks import Block, Blocks
from tablestats.operators.regression.model import Regression
from tablestats.operators.tasks import PARTIAL_SUMS_SCHEMA, map_rows
from tablestats.session import checkpoint

_SPECTRUM_CHUNK_SCHEMA = "_to bigint, _from bigint, _piece binary"


def _shuffle_and_apply(
    chunks_df: DataFrame, labels: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Group spectrum chunks by target, concatenate them in source order and call `func(n, target, spectra)`."""

    def concat_and_apply(
        n: int, target: int, chunks: pa.RecordBatch
    ) -> Iterable[tuple]:
        return func(
            n,
            target,
            np.frombuffer(
                b"".join(chunks.sort_by("_from")["_piece"].to_pylist()), complex
            ),
        )

    grouped_df = chunks_df.groupBy(*labels, "_to").agg(
        collect_list(struct("_from", "_piece")).alias("_pieces")
    )
    return map_rows(
        grouped_df, concat_and_apply, ["n", "_to", "_pieces"], schema, labels
    )


def _band_edges(n: int, block_size: int) -> np.ndarray:
    """Return the frequency band boundaries. Using one band per block keeps each band about the size of a block."""
    num_bands = min(-(-n // block_size), block_size + 1)
    return np.arange(num_bands + 1) * (block_size + 1) // num_bands


def _scatter_spectrum(block: Block, signals: np.ndarray) -> Iterable[tuple]:
    spectrum = np.fft.rfft(signals, 2 * block.size, axis=0)
    for band, chunk in enumerate(
        np.split(spectrum, _band_edges(block.fit.n, block.size)[1:-1])
    ):
        yield band, block.number, chunk.tobytes()


def compute_kernel_products(
    blocks: Blocks,
    regression: Regression,
    scores: Callable[..., np.ndarray],
    weights: Callable[..., np.ndarray],
    using: Sequence[str],
) -> DataFrame:
    """Compute partial sums of weights(t - s) times the outer product of the scores, over all row pairs s <= t.

    The result follows `PARTIAL_SUMS_SCHEMA`. Both callbacks also receive the model columns listed in `using`.
    """
    block_size = blocks.size

    def transform_block(block: Block, *args) -> Iterable[tuple]:
        # Block d also emits the kernel weights for block pairs at offset d, in FFT order.
        lags = block.number * block_size + np.fft.ifftshift(
            np.arange(-block_size, block_size)
        )
        kernel = np.where(lags >= 0, weights(np.abs(lags), *args), 0)
        block_scores = block.own(scores(block, *args))
        return _scatter_spectrum(
            block,
            np.column_stack(
                [
                    kernel,
                    np.pad(
                        block_scores, ((0, 2 * block_size - len(block_scores)), (0, 0))
                    ),
                ]
            ),
        )

    def compute_band_products(
        n: int, band: int, spectra: np.ndarray
    ) -> Iterable[tuple]:
        frequencies = np.arange(*_band_edges(n, block_size)[band : band + 2])
        num_blocks = -(-n // block_size)
        spectra = spectra.reshape(num_blocks, len(frequencies), -1)
        block_axis_fft = np.fft.fft(spectra, 2 * num_blocks, axis=0)
        filtered = np.fft.ifft(
            block_axis_fft[:, :, :1] * block_axis_fft[:, :, 1:], axis=0
        )[:num_blocks]
        # Double every frequency except DC and Nyquist to account for conjugate symmetry.
        filtered *= np.where(frequencies % block_size == 0, 1, 2)[:, None] / (
            2 * block_size
        )
        yield band, [
            np.tensordot(
                spectra[:, :, 1:].conj(), filtered, axes=([0, 1], [0, 1])
            ).real.ravel()
        ]

    return _shuffle_and_apply(
        blocks.map(regression, transform_block, _SPECTRUM_CHUNK_SCHEMA, using=using),
        regression.labels,
        compute_band_products,
        PARTIAL_SUMS_SCHEMA,
    )


def find_peak_lag(
    blocks: Blocks,
    regression: Regression,
    gain: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> DataFrame:
    """Return each model's first `_lag` that maximizes the running sum of gain(lags, residual autocorrelations, n)."""
    block_size = blocks.size
    labels = regression.labels

    def transform_block(block: Block) -> Iterable[tuple]:
        return _scatter_spectrum(
            block, block.own(block.residuals) / np.sqrt(block.fit.rss)
        )

    def autocorrelate_band(n: int, band: int, spectra: np.ndarray) -> Iterable[tuple]:
        frequencies = np.arange(*_band_edges(n, block_size)[band : band + 2])
        num_blocks = -(-n // block_size)
        block_axis_fft = np.fft.fft(
            spectra.reshape(num_blocks, -1), 2 * num_blocks, axis=0
        )
        cross_spectra = np.fft.ifft(np.square(np.abs(block_axis_fft)), axis=0)
        # Lag segment d combines block pairs at offset d with those at offset d + 1, shifted by one block.
        for segment, chunk in enumerate(
            cross_spectra[:num_blocks]
            + (-1.0) ** frequencies * cross_spectra[1 : num_blocks + 1]
        ):
            yield segment, band, chunk.tobytes()

    def summarize_segment(
        n: int, segment: int, spectrum: np.ndarray
    ) -> Iterable[tuple]:
        lags = segment * block_size + np.arange(block_size)
        cumulative_gain = np.cumsum(gain(lags, np.fft.irfft(spectrum)[:block_size], n))
        yield lags[cumulative_gain.argmax()], cumulative_gain.max(), cumulative_gain[-1]

    segments_df = _shuffle_and_apply(
        blocks.map(regression, transform_block, _SPECTRUM_CHUNK_SCHEMA),
        labels,
        autocorrelate_band,
        _SPECTRUM_CHUNK_SCHEMA,
    )
    peaks_df = checkpoint(
        _shuffle_and_apply(
            segments_df,
            labels,
            summarize_segment,
            "_lag bigint, _peak double, _total double",
        )
    )
    peaks_df = GroupOrdering(peaks_df, ["_lag"], labels).add(
        _through=running_sum("_total")
    )
    peak_heights_df = peaks_df.select(
        *labels, "_lag", expr("_through - _total + _peak AS _height")
    )
    return get_first_row_per_group(
        peak_heights_df, [descending("_height"), "_lag"], labels
    ).drop("_height")
