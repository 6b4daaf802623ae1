"""Limit shuffle disk usage by processing keys in sequential, hash-partitioned batches (waves)."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame

from tableferry.runtime import release_shuffles
from tableferry.storage.folders import Folder
from tableferry.storage.parquet import read_parquet_dirs, write_to_new_dir

# Shuffle budget per wave: a fraction of the input size, but at least MIN_WAVE_BYTES.
WAVE_SHARE, MIN_WAVE_BYTES = 0.25, 128 * 2**20
# Below this size, shuffle cleanup is not worth waiting for.
MIN_RELEASED_BYTES = 8 * 2**20


@dataclass(frozen=True)
class WaveScheduler:
    """Keeps each step's temporary disk usage proportional to ``input_bytes``."""

    input_bytes: int

    def store(
        self,
        transform: Callable[[DataFrame, Folder], DataFrame],
        df: DataFrame,
        key: str,
        shuffle_bytes: int,
        folder: Folder,
    ) -> DataFrame:
        """Apply ``transform`` to ``df`` in waves and write the results under ``folder``.

        ``shuffle_bytes`` is the estimated total shuffle size. The transform must process each value
        of ``key`` independently. It receives one wave's rows and a scratch directory, which is
        deleted along with the shuffle files before the next wave.
        """
        wave_count = max(
            1, ceil(shuffle_bytes / max(MIN_WAVE_BYTES, WAVE_SHARE * self.input_bytes))
        )
        outputs = []
        for wave in range(wave_count):
            wave_filter = (
                f"pmod(xxhash64({key}), {wave_count}) = {wave}"
                if wave_count > 1
                else "true"
            )
            with folder.fresh_child("wave") as scratch_dir:
                outputs.append(
                    write_to_new_dir(
                        transform(df.filter(wave_filter), scratch_dir), folder
                    )
                )
            self.release(folder, shuffle_bytes)
        return read_parquet_dirs(
            folder, (output.folder.name for output in outputs), outputs[0].schema
        )

    def release(self, folder: Folder, shuffle_bytes: int = 0) -> None:
        """Free the disk space used by completed shuffles, unless they are too small to matter."""
        if max(self.input_bytes, shuffle_bytes) >= MIN_RELEASED_BYTES:
            release_shuffles(folder.spark)
