"""Reading the corpus tables, choosing free column names and cutting texts into terms."""

from __future__ import annotations

import functools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``modulus``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % modulus


def hash_share(column: Column) -> Column:
    """A stable pseudo-random number in [0, 1) for each value of ``column``."""
    return F.pmod(F.xxhash64(column, F.lit("share")), F.lit(1 << 30)) / float(1 << 30)


#: Bytes of a text that are cut into terms at once.
TEXT_PIECE = 1 << 22


@functools.cache
def _term_table(term_bytes: bytes) -> bytes:
    """Translates ASCII capitals to small letters and every byte outside terms to a space."""
    return bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in (x if x in term_bytes else 32 for x in range(256)))


def term_lists(text: str | None, term_bytes: bytes) -> Iterator[list[bytes]]:
    """The runs of ``term_bytes`` in the UTF-8 form of a whole text, in lists; only A to Z become lower case.

    Usually one list; a very long text gives several, so that its terms are
    never all in memory.
    """
    data = (text or "").encode().translate(_term_table(term_bytes))
    start = 0
    while start < len(data):
        end = data.find(b" ", start + TEXT_PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
