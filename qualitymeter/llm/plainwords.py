"""Words of letters and digits, found for a whole column of texts in one pass.

Texts are lower-cased (A to Z only) and joined. No capital letter is left then, so a
capital marks the end of each text, and one regular expression finds words and marks alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from qualitymeter.llm.wordhash import slices

SLICE_BYTES = 1 << 22
END = b"Z"
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_FOUND = re.compile(rb"[0-9a-z\x80-\xff]+|" + END)


def words_and_ends(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts in a row, each text followed by ``END``, and where those marks are.

    NULL counts as an empty text.
    """
    plain = [t.lower() for t in texts.fill_null("").cast(pa.large_binary()).to_pylist()]
    words = _FOUND.findall(END.join([*plain, b""]))
    ends, at = np.empty(len(plain), np.int64), -1
    for i in range(len(plain)):
        ends[i] = at = words.index(END, at + 1)
    return words, ends


def in_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Parts of a column that fit in memory as words; a very long text is a part alone."""
    yield from slices(texts.fill_null("").cast(pa.large_string()), SLICE_BYTES)
