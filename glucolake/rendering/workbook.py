"""Render the report's two numeric tables as one Office Open XML workbook per subject."""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucolake.functions.text import joined, template, xml_escaped
from glucolake.operators.relational import ordered_list
from glucolake.operators.report_data import build_table_rows

# Names of the two sheets, in order.
SHEET_NAMES = ("Glycémie mensuelle", "Doses par heure")

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"


def render_workbooks(cells: DataFrame) -> DataFrame:
    """Return each subject's workbook in a binary ``text`` column. Spark builds the sheet XML; Python only zips it."""
    static_parts = _build_static_parts()

    def zip_workbook(sheets: list[str]) -> bytes:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, part in (
                static_parts
                | {f"xl/sheet{n}.xml": sheet for n, sheet in enumerate(sheets, 1)}
            ).items():
                archive.writestr(zipfile.ZipInfo(name), part, zipfile.ZIP_DEFLATED)
        return buffer.getvalue()

    @F.pandas_udf("binary")
    def zip_workbook_udf(sheets: pd.Series) -> pd.Series:
        return sheets.map(zip_workbook)

    header = F.when(
        F.col("row_no") == 1, template("<row>{}</row>", joined("headings", _text_cell))
    )
    numeric_cells = joined(
        "numbers", lambda number: template("<c><v>{}</v></c>", number)
    )
    row = F.concat_ws(
        "",
        header,
        template("<row>{}{}</row>", _text_cell(F.col("row_label")), numeric_cells),
    )
    sheet = template(
        f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{{}}</sheetData></worksheet>',
        F.array_join("rows", ""),
    )
    return (
        build_table_rows(cells)
        .groupBy("subject_id", "sheet_no")
        .agg(ordered_list("row_no", row).alias("rows"))
        .groupBy("subject_id")
        .agg(ordered_list("sheet_no", sheet).alias("sheets"))
        .select("subject_id", zip_workbook_udf("sheets").alias("text"))
    )


def _text_cell(words: Column) -> Column:
    return template('<c t="inlineStr"><is><t>{}</t></is></c>', xml_escaped(words))


def _build_static_parts() -> dict[str, str]:
    """Build the package metadata parts: content types, relationships and the workbook's sheet list."""

    def build_relationships(rel_type: str, targets: list[str]) -> str:
        relationships = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, target in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{"".join(relationships)}</Relationships>'

    part_types = {
        "workbook": "sheet.main",
        "sheet1": "worksheet",
        "sheet2": "worksheet",
    }
    content_types = (
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
        + "".join(
            f'<Override PartName="/xl/{part}.xml" ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.{part_type}+xml"/>'
            for part, part_type in part_types.items()
        )
    )
    sheets = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="r{n}"/>'
        for n, name in enumerate(SHEET_NAMES, 1)
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">{content_types}</Types>',
        "_rels/.rels": build_relationships("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            "worksheet", ["sheet1.xml", "sheet2.xml"]
        ),
    }
