"""Surrogate keys that are unique across writes, without a shuffle or a scan of existing rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# monotonically_increasing_id() stores the row number in its low 33 bits and the partition (task)
# ID in the upper bits.
_SPARK_ROW_BITS = 33


@dataclass(frozen=True)
class KeyBitLayout:
    """Bit layout of a positive 64-bit key: write number, task ID and row number."""

    task_bits: int
    row_bits: int

    def assign(self, df: DataFrame, key_col: str, write_no: int) -> DataFrame:
        """Add the surrogate key column `key_col`. Call this after the last shuffle of a write.

        Keys are neither consecutive nor deterministic across runs. A write that exceeds its
        allocated bits fails instead of producing duplicate keys.
        """
        write_shift = self.task_bits + self.row_bits
        if not 0 <= write_no < 2 ** (63 - write_shift):
            raise OverflowError(
                f"no keys are left for write {write_no}; rebuild the table"
            )
        task_id = F.shiftright(key_col, _SPARK_ROW_BITS)
        row_number = F.col(key_col).bitwiseAND(2**_SPARK_ROW_BITS - 1)
        key = F.when(
            (task_id < 2**self.task_bits) & (row_number < 2**self.row_bits),
            (write_no << write_shift)
            + F.shiftleft(task_id, self.row_bits)
            + row_number,
        ).otherwise(
            F.raise_error(
                f"too many tasks, or rows in one task, for unique {key_col} values"
            )
        )
        return df.withColumn(key_col, F.monotonically_increasing_id()).withColumn(
            key_col, key
        )


# Supports 8,192 writes of about a million tasks with a billion rows each.
BATCH_KEY_LAYOUT = KeyBitLayout(task_bits=20, row_bits=30)
# Supports about four million micro-batches of 65,536 tasks with 33 million rows each.
STREAM_KEY_LAYOUT = KeyBitLayout(task_bits=16, row_bits=25)
