"""Helpers for building small tables and feed files in tests."""

import bz2
import gzip
import io
import pickle
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.sources.datasets import SCHEMAS

at = datetime.fromisoformat


def arrow(schema: StructType, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from mappings in which omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow(schema, rows), schema)


def collect_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, collected), key=lambda row: [(value is None, value) for value in row]
    )


def write_dataset(folder: Path, **tables: Iterable) -> str:
    """Write a complete dataset as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(arrow(schema, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def make_quote_file(rows: Iterable[Sequence], extension: str = ".bz2") -> bytes:
    """Build a quote file from (symbol, name, last, volume) rows."""
    quotes = pd.DataFrame(list(rows), columns=["symbol", "name", "last", "volume"])
    content = pickle.dumps(quotes.set_index("symbol", drop=False))
    return {".bz2": bz2.compress, ".gz": gzip.compress}.get(extension, bytes)(content)


def encode_tsv(*lines: Sequence[str]) -> bytes:
    return "".join("\t".join(line) + "\n" for line in lines).encode()


def workbook(*lines: Sequence[str | float | None], inline: bool = False) -> bytes:
    """Build an XLSX workbook whose first sheet contains ``lines`` but is stored as ``sheet2.xml``."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: str | float) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        runs = f"<r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r>"
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(f"<si>{runs}<rPh><t>reading aid</t></rPh></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows = "".join(
        f"<row>{''.join(render_cell(f'{chr(65 + x)}{y}', value) for x, value in enumerate(line) if value is not None)}</row>"
        for y, line in enumerate(lines, start=1)
    )
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    sheets = '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>'
    parts = {
        "workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}">{sheets}</workbook>',
        "_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{relationships_ns}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{relationships_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{relationships_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>""",
        "worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>",
        "sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()
