"""CSV-backed table stores for human readers and external tools."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from rungboard.sources.file_order import FILE_BLOCK_EXPRS, with_row_seq
from rungboard.sources.sheets import read_csv_files, write_csv_folder
from rungboard.sources.store import TableStore, Written

_LEADERBOARD_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvTableStore(TableStore):
    """A `TableStore` of CSV files, which are read back with the schema they were written with.

    `written(name).paths` gives a table's folder, whose files are ordered by name. Null is written
    as NA, and the string 'NA' is quoted. The read fails if an edit has left a row malformed.
    """

    def scan(self, table_info: Written, *extra_exprs: str) -> DataFrame:
        df = read_csv_files(self.spark, table_info.paths, table_info.schema)
        validity_check = F.assert_true(
            F.isnull("reason"), F.concat_ws(": ", "file", "reason", "record")
        )
        return df.where(validity_check.isNull()).selectExpr(
            *table_info.schema.names, *extra_exprs
        )

    def _write(self, name: str, df: DataFrame, path: str) -> None:
        write_csv_folder(df, path)


class CsvLeaderboards(TableStore):
    """CSV leaderboards for spreadsheets, with nulls as empty fields and strings unmodified."""

    def read_in_order(self, name: str) -> DataFrame:
        """Read a leaderboard, adding each row's 1-based `position` in file order."""
        df = with_row_seq(self.scan(self.written(name), *FILE_BLOCK_EXPRS)).fillna(
            "", "team"
        )
        return df.selectExpr("row_seq + 1 AS position", "* EXCEPT (row_seq)")

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("csv")
        return reader.options(
            **_LEADERBOARD_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        formatted_rating = F.when(
            F.isnotnull("rating"), F.format_string("%.1f", "rating")
        )
        writer = df.withColumn("rating", formatted_rating).write.format("csv")
        return writer.options(**_LEADERBOARD_CSV_OPTIONS, emptyValue="", lineSep="\n")
