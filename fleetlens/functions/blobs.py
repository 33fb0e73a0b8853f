"""Decoding of stored blobs that hold base64 text of a gzip stream.

Spark has no gzip expression, so the inflate step runs as an Arrow-batched pandas
UDF on the executors. Only text that can be a gzip stream reaches Python: base64 of
the gzip magic bytes always begins with ``H4sI``. The UDF body is built inside a
function so that it travels to the executors by value and needs no package there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

GZIP_BASE64_PREFIX = "H4sI"


def _make_inflater():
    import base64
    import binascii
    import gzip
    import zlib

    def inflate(text):
        if text is None:
            return None
        try:
            return gzip.decompress(base64.b64decode(text, validate=True)).decode("utf-8")
        except (binascii.Error, ValueError, OSError, EOFError, zlib.error, UnicodeDecodeError):
            return None

    return inflate


def inflate_text(text):
    """Python form of the decoder: UTF-8 text inside base64 of gzip, else None."""
    return _make_inflater()(text)


def _make_udf():
    inflate = _make_inflater()

    def inflate_batch(texts):
        return texts.map(inflate)

    return F.pandas_udf(inflate_batch, T.StringType())


_UDF = None


def inflate_base64_gzip(text: Column) -> Column:
    """The UTF-8 text inside base64-of-gzip ``text``, or null when it is not such a blob."""
    global _UDF
    if _UDF is None:
        _UDF = _make_udf()
    candidate = F.when(F.startswith(text, F.lit(GZIP_BASE64_PREFIX)), text)
    return _UDF(candidate)
