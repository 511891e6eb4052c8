"""Detect the encoding and CSV dialect of a spreadsheet export from its first bytes."""

import codecs
import csv
import io
from collections.abc import Collection
from itertools import islice
from typing import NamedTuple

DELIMITERS = ",;\t|"

# Default encoding of non-Unicode spreadsheet exports in the Russian locale.
LEGACY_ENCODING = "windows-1251"


class Dialect(NamedTuple):
    """The CSV format of an export, and its header row parsed with that format."""

    encoding: str
    delimiter: str
    line_end: str
    titles: list[str]


def detect_dialect(
    sample: bytes, headers: Collection[str], header_row: int = 1
) -> Dialect:
    """Return the dialect whose parsed header row matches the most expected `headers`.

    Only the header row is scored, because semicolon-delimited data rows may contain more commas than semicolons.
    The line terminator is taken from the end of that row, ignoring line breaks inside quoted fields.
    """
    encoding = _detect_encoding(sample)
    lines = io.StringIO(
        sample.decode(encoding, "ignore").removeprefix("\ufeff"), newline=""
    ).readlines()

    def parse_header(delimiter: str) -> Dialect:
        reader = csv.reader(lines, delimiter=delimiter)
        header_fields = next(islice(filter(None, reader), header_row - 1, None), [])
        last_line = lines[reader.line_num - 1] if header_fields else ""
        return Dialect(
            encoding,
            delimiter,
            last_line[len(last_line.rstrip("\r\n")) :] or "\n",
            header_fields,
        )

    return max(
        map(parse_header, DELIMITERS),
        key=lambda dialect: len(set(headers).intersection(dialect.titles)),
    )


def _detect_encoding(sample: bytes) -> str:
    if sample.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "UTF-16"
    try:
        # Decode incrementally because the sample may end in the middle of a multibyte character.
        codecs.getincrementaldecoder("UTF-8")().decode(sample)
    except UnicodeDecodeError:
        return "UTF-8" if sample.startswith(codecs.BOM_UTF8) else LEGACY_ENCODING
    return "UTF-8"
