"""Read the first sheet of an ``.xlsx`` workbook, a format for which Spark has no built-in reader."""

import io
import posixpath
from collections.abc import Iterator
from xml.etree import ElementTree
from zipfile import ZipFile


def first_sheet_rows(content: bytes) -> Iterator[list[str]]:
    """Yield each non-empty row as strings. Numbers keep their stored form; omitted cells become empty strings."""
    with ZipFile(io.BytesIO(content)) as archive:

        def parse_part(target: str) -> ElementTree.Element:
            return ElementTree.fromstring(
                archive.read(posixpath.normpath(posixpath.join("/xl", target))[1:])
            )

        relationships = list(parse_part("_rels/workbook.xml.rels"))
        first_sheet = parse_part("workbook.xml").find("{*}sheets/{*}sheet")
        rel_id = next(
            value for key, value in first_sheet.items() if key.endswith("}id")
        )
        sheet = parse_part(
            {rel.get("Id"): rel.get("Target") for rel in relationships}[rel_id]
        )
        shared_strings = [
            _rich_text(item)
            for rel in relationships
            if rel.get("Type").endswith("/sharedStrings")
            for item in parse_part(rel.get("Target"))
        ]
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        cells: list[str] = []
        for cell in row.iterfind("{*}c"):
            cells += [""] * (_column_number(cell.get("r", "")) - 1 - len(cells))
            cells.append(_cell_text(cell, shared_strings))
        if any(cells):
            yield cells


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    if cell.get("t") == "inlineStr":
        return "".join(_rich_text(item) for item in cell.iterfind("{*}is"))
    raw_value = cell.findtext("{*}v", "")
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )


def _rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )


def _column_number(address: str) -> int:
    """Return the 1-based column number: 1 for ``A7``, 27 for ``AA7``, or 0 for an empty address."""
    letters = address.rstrip("0123456789")
    if len(letters) > 3:
        raise ValueError(f"no such cell: {address}")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**exponent
        for exponent, letter in enumerate(reversed(letters))
    )
