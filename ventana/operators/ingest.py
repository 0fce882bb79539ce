"""From uploaded CSV files to typed ledger rows, with per-file reports.

``conform_upload_rows`` is the whole cleaning step: header names map to ledger
columns, NA tokens become null, text is trimmed, measures are parsed leniently,
and the load-time lineage and copy columns are added.  Rows with more fields than
the header, or a measure too large for the ledger, are rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ventana.functions.cleaning import clean_number, clean_text, measure_overflows, parse_date, strip_whitespace
from ventana.functions.columns import div_half_up
from ventana.operators.ranking import materialize
from ventana.schema import (
    CLIENT_NAME_DEFAULT,
    CLIENT_TYPE_DEFAULT,
    CSV_HEADER_TO_COLUMN,
    EXECUTIVE_DEFAULT,
    EXPECTED_HEADERS,
    LEDGER_COLUMNS,
    MEASURE_COLUMNS,
    NA_TOKENS,
    PRODUCT_DEFAULT,
)
from ventana.sources.uploads import expected_headers, na_to_null, tokenize_uploads, upload_headers

# Keywords that identify a sales-rep column in an upload header (lower-cased contains).
SELLER_KEYWORDS = ["comercial", "vendedor", "agente", "seller", "sales"]


def accepted_name(file_name: Column | str = "file_name") -> Column:
    """Only files named ``*.csv`` (case-sensitive) are loaded."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return c.endswith(".csv")


def _cell(header: str) -> Column:
    return na_to_null(F.col("cells").getItem(header))


def conform_with_reasons(uploads: DataFrame, keep_cells: bool = False) -> DataFrame:
    """Every data row of every file, typed, with ``reject_reason`` (null for good rows);
    ``keep_cells`` also keeps the raw cells by header name.

    The load-time copies are the cleaned texts, or their placeholder where a text is null; a
    cell of quoted blanks is a text, '', in both.

    The projection is staged (raw cells, then parsed values, then typed columns) so each
    cell is parsed once and every stage stays small enough for generated code.
    """
    rows = tokenize_uploads(uploads, aligned=not keep_cells)
    keep = ["cells"] if keep_cells else []

    def cell(i: int, header: str) -> Column:
        return _cell(header) if keep_cells else na_to_null(F.col("values")[i])

    raw = rows.select(
        "file_id", "row_no", "n_fields", "header_len", "uploaded_at",
        F.col("file_name").alias("filename"),
        *[cell(i, h).alias(f"_raw_{c}") for i, (h, c) in enumerate(CSV_HEADER_TO_COLUMN)],
        *keep,
    )
    parsed = raw.select(
        "file_id", "row_no", "n_fields", "header_len", "uploaded_at", "filename",
        *[
            (clean_number(f"_raw_{c}") if c in MEASURE_COLUMNS else clean_text(f"_raw_{c}")).alias(c)
            for _, c in CSV_HEADER_TO_COLUMN
        ],
        *[measure_overflows(f"_raw_{c}").alias(f"_big_{c}") for c in MEASURE_COLUMNS],
        *keep,
    )
    too_large = F.array_compact(F.array(*[F.when(F.col(f"_big_{c}"), F.lit(c)) for c in MEASURE_COLUMNS]))
    reason = F.when(F.col("n_fields") > F.col("header_len"), F.lit("too many fields")).when(
        F.size(too_large) > 0, F.concat(F.lit("value too large in "), F.array_join(too_large, ", "))
    )
    typed = parsed.select(
        "file_id",
        "row_no",
        "uploaded_at",
        "filename",
        *[c for _, c in CSV_HEADER_TO_COLUMN],
        reason.alias("reject_reason"),
        *keep,
    )
    return typed.withColumns(
        {
            "client_name": F.coalesce("cliente", F.lit(CLIENT_NAME_DEFAULT)),
            "client_type": F.coalesce("tipo_de_cliente", F.lit(CLIENT_TYPE_DEFAULT)),
            "executive": F.coalesce("comercial", F.lit(EXECUTIVE_DEFAULT)),
            "product": F.coalesce("articulo", F.lit(PRODUCT_DEFAULT)),
            "value": F.col("venta").cast("double"),
            "date": parse_date("fecha", F.col("uploaded_at")),
            "description": F.format_string("Importado desde %s - Fila %d", F.col("filename"), F.col("row_no")),
        }
    )


def conform_upload_rows(uploads: DataFrame) -> DataFrame:
    """The good rows of every file as ledger rows keyed by (file_id, row_no)."""
    good = conform_with_reasons(uploads).filter(F.col("reject_reason").isNull())
    return good.select("file_id", "row_no", *[c for c in LEDGER_COLUMNS if c != "id"])


def rejected_rows(uploads: DataFrame) -> DataFrame:
    """Bad rows with file, row and reason (the quarantine list)."""
    return conform_with_reasons(uploads).filter(F.col("reject_reason").isNotNull()).select(
        "file_id", "row_no", "reject_reason"
    )


def check_amounts(uploads: DataFrame) -> DataFrame:
    """Good rows whose amounts contradict each other by over 1 %: one row for each failed check.

    Sales should be quantity times price, cost quantity times unit cost, and margin sales minus
    cost.  A check is left out for files whose header lacks one of its columns.
    """
    header_of = {column: header for header, column in CSV_HEADER_TO_COLUMN}
    checks = {
        "venta": (["cantidad", "p_venta"], F.col("cantidad") * F.col("p_venta")),
        "costo": (["cantidad", "c_unit"], F.col("cantidad") * F.col("c_unit")),
        "mb": (["venta", "costo"], F.col("venta") - F.col("costo")),
    }
    heads = upload_headers(uploads)
    usable = [
        F.when(F.forall(F.array(*[F.lit(header_of[x]) for x in [column, *others]]), lambda x: F.array_contains("header", x)), F.lit(column))
        for column, (others, _) in checks.items()
    ]
    heads = heads.select("file_id", F.array_compact(F.array(*usable)).alias("usable"))
    found = [
        F.struct(F.lit(column).alias("columna"), F.col(column).alias("valor"), expected.cast("decimal(32,8)").alias("esperado"))
        for column, (_, expected) in checks.items()
    ]
    rows = conform_upload_rows(uploads).select("file_id", "row_no", *MEASURE_COLUMNS).join(heads, "file_id")
    rows = rows.select("file_id", "row_no", "usable", F.inline(F.array(*found)))
    larger = F.greatest(F.abs("valor"), F.abs("esperado"))
    wrong = F.abs(F.col("valor") - F.col("esperado")) * 100 > larger
    return rows.where(F.array_contains("usable", F.col("columna")) & wrong).select(
        "file_id", "row_no", "columna", "valor", F.col("esperado").cast("double").alias("esperado")
    )


def check_headers(uploads: DataFrame) -> DataFrame:
    """Matched, missing and extra header names against the 29 expected, per file."""
    h = upload_headers(uploads)
    exp = expected_headers()
    matched = F.filter(exp, lambda x: F.array_contains(F.col("header"), x))
    missing = F.filter(exp, lambda x: ~F.array_contains(F.col("header"), x))
    extra = F.filter(F.col("header"), lambda x: ~F.array_contains(exp, x))
    return h.select(
        "file_id",
        matched.alias("matched_columns"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
    ).select(
        "*",
        div_half_up(F.size("matched_columns") * 100, F.lit(len(EXPECTED_HEADERS)), 2).alias("match_percentage"),
        (F.size("missing_columns") == 0).alias("ready_to_upload"),
    )


def load_report(uploads: DataFrame, max_errors: int = 10) -> DataFrame:
    """Per file: rows read, good, saved and failed, the header, the first errors and a
    status ('bad_name', 'empty', 'no_good_rows' or 'loaded')."""
    # Read twice below: kept, so that no file is parsed again.
    rows = materialize(conform_with_reasons(uploads).select("file_id", "row_no", "reject_reason"))
    counts = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("reject_reason").isNull()).alias("_good"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("_bad"),
    )
    bad = rows.filter(F.col("reject_reason").isNotNull())
    first_bad = bad.withColumn("_k", F.row_number().over(Window.partitionBy("file_id").orderBy("row_no"))).filter(
        F.col("_k") <= max_errors
    )
    errors = first_bad.groupBy("file_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("row_no", "reject_reason"))),
            lambda s: F.format_string("Fila %d: %s", s["row_no"], s["reject_reason"]),
        ).alias("first_errors")
    )
    files = uploads.select("file_id", "file_name")
    heads = upload_headers(uploads)
    rep = files.join(heads, "file_id", "left").join(counts, "file_id", "left").join(errors, "file_id", "left")
    ok_name = accepted_name("file_name")
    total = F.coalesce("_total", F.lit(0))
    good = F.coalesce("_good", F.lit(0))
    status = (
        F.when(~ok_name, "bad_name").when(total == 0, "empty").when(good == 0, "no_good_rows").otherwise("loaded")
    )
    zero = F.lit(0).cast("long")
    return rep.select(
        "file_id",
        "file_name",
        status.alias("status"),
        F.when(ok_name, total).otherwise(zero).cast("long").alias("total_rows"),
        F.when(ok_name, good).otherwise(zero).cast("long").alias("processed_rows"),
        F.when(status == "loaded", good).otherwise(zero).cast("long").alias("saved_rows"),
        F.when(ok_name, F.coalesce("_bad", F.lit(0))).otherwise(zero).cast("long").alias("errors_count"),
        F.when(ok_name, F.size("header")).otherwise(F.lit(0)).cast("int").alias("columns_count"),
        F.when(ok_name, F.col("header")).otherwise(F.array().cast("array<string>")).alias("columns_found"),
        F.when(ok_name, F.coalesce("first_errors", F.array().cast("array<string>"))).otherwise(
            F.array().cast("array<string>")
        ).alias("first_errors"),
    )


def preview(uploads: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` data rows of each file as raw text by header name (NA tokens as
    null, missing trailing fields null, extra fields dropped).  Nothing is stored."""
    parsed = tokenize_uploads(uploads, first=rows)
    return parsed.select(
        "file_id", "row_no", F.transform_values("cells", lambda k, v: na_to_null(v)).alias("cells")
    )


def seller_column_values(uploads: DataFrame) -> DataFrame:
    """Per file, the first header naming a sales-rep column (by keyword) and the distinct
    trimmed values of that column over the good rows."""
    heads = upload_headers(uploads)
    keywords = F.array(*[F.lit(k) for k in SELLER_KEYWORDS])

    def is_seller(name: Column) -> Column:
        return F.exists(keywords, lambda k: F.lower(name).contains(k))

    picked = heads.select("file_id", F.try_element_at(F.filter("header", is_seller), F.lit(1)).alias("column_used")).filter(
        F.col("column_used").isNotNull()
    )
    cells = conform_with_reasons(uploads, keep_cells=True).filter(F.col("reject_reason").isNull())
    vals = cells.join(picked, "file_id").select(
        "file_id", "column_used", strip_whitespace(na_to_null(F.col("cells")[F.col("column_used")])).alias("value")
    )
    return (
        vals.filter(F.col("value").isNotNull() & (F.col("value") != "") & ~F.col("value").isin(*NA_TOKENS))
        .distinct()
        .orderBy("file_id", "value")
    )
