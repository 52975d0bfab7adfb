"""Audits, reports and a validated load for the school enrolment database.

The enrolment export breaks its own DDL on a small share of rows: repeated
or NULL keys, missing required values, repeated emails and validation codes,
out-of-range numbers, overlong text, malformed amounts and dates, and
references to rows that do not exist.  The audits find each kind; the
validated load applies all of them together and keeps only consistent rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmart import schemas, sources
from callmart.functions import conform_date, conform_decimal, strip_ws
from callmart.operators.constraints import (
    apply_defaults, missing_references, null_counts, overlong_values, repeated_keys,
    repeated_values, rule_violations, trimmed_length,
)
from callmart.session import reliable_checkpoint

PK = schemas.PRIMARY_KEYS
RULES = ["primary_key", "not_null", "unique", "check", "varchar", "type", "foreign_key"]


def _tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return sources.read_enrolment(spark, base)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def monto_value(col: str = "monto") -> Column:
    """Payment amount conformed to DECIMAL(10,2) (NULL when absent or malformed)."""
    return conform_decimal(col, 10, 2)


def fecha_value(col: str = "fecha_pago") -> Column:
    """Payment date conformed to DATE (NULL when absent or not a real YYYY-MM-DD day)."""
    return conform_date(col)


# ---------------------------------------------------------------- audits

def primary_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """NULL or repeated primary keys in the seven tables (exact repeats count)."""
    t = _tables(spark, base)
    return _union([
        repeated_keys(t[name], key).select(F.lit(name).alias("table_name"),
                                           F.col("key_value").cast("long"), "row_count")
        for name, key in PK.items()
    ])


def not_null_audit(spark: SparkSession, base: str) -> DataFrame:
    """NULL rows of every column the schema declares NOT NULL (zero counts included)."""
    t = _tables(spark, base)
    return _union([
        null_counts(t[name], cols).select(F.lit(name).alias("table_name"), "column_name", "null_rows")
        for name, cols in schemas.NOT_NULL.items()
    ])


def unique_audit(spark: SparkSession, base: str) -> DataFrame:
    """Values repeated in a column declared UNIQUE (exact comparison; NULLs never collide)."""
    t = _tables(spark, base)
    return _union([
        repeated_values(t[name], c).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                           "dup_value", "row_count")
        for name, cols in schemas.UNIQUE.items() for c in cols
    ])


def _check_columns(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Tables with the CHECK columns in their numeric form (payments' amount conformed)."""
    return {"cursos": t["cursos"], "pagos": t["pagos"].withColumn("_monto_raw", F.col("monto"))
            .withColumn("monto", monto_value("_monto_raw"))}


def check_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking a CHECK rule: course length, session count, payment amount."""
    t = _check_columns(_tables(spark, base))
    out = []
    for name, column, predicate in schemas.CHECKS:
        df = t[name]
        bad = F.col("_monto_raw") if column == "monto" else F.col(column).cast("string")
        out.append(rule_violations(df, F.expr(predicate)).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(PK[name]).alias("row_id"), bad.alias("bad_value")))
    return _union(out)


def foreign_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Non-NULL foreign keys naming no parent row, per reference and missing id."""
    t = _tables(spark, base)
    return _union([
        missing_references(t[child], col, t[parent], PK[parent]).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.col("missing_id").cast("long"), "row_count")
        for child, col, parent in schemas.FOREIGN_KEYS
    ])


def varchar_audit(spark: SparkSession, base: str) -> DataFrame:
    """Text longer than its VARCHAR limit, one row per (row, column); repeats included."""
    t = _tables(spark, base)
    return _union([
        overlong_values(t[name], limits, PK[name]).select(
            F.lit(name).alias("table_name"), "column_name", "row_id", "char_length", "max_length")
        for name, limits in schemas.VARCHAR_LIMITS.items()
    ])


def type_conformance(spark: SparkSession, base: str) -> DataFrame:
    """Payment amounts and dates that do not fit DECIMAL(10,2) and DATE (NULL passes)."""
    p = _tables(spark, base)["pagos"]
    checks = F.array(
        F.struct(F.lit("monto").alias("column_name"), F.col("monto").alias("raw_value"),
                 (F.col("monto").isNotNull() & monto_value().isNull()).alias("bad")),
        F.struct(F.lit("fecha_pago").alias("column_name"), F.col("fecha_pago").alias("raw_value"),
                 (F.col("fecha_pago").isNotNull() & fecha_value().isNull()).alias("bad")),
    )
    return p.select("id_pago", F.explode(F.filter(checks, lambda s: s["bad"])).alias("v")).select(
        F.lit("pagos").alias("table_name"), "v.column_name", F.col("id_pago").alias("row_id"),
        "v.raw_value")


def column_default(spark: SparkSession, base: str) -> DataFrame:
    """Courses with the delivery flag defaulted to false when the column is omitted."""
    raw = sources.load(spark, sources.table_path(base, "cursos"))
    return apply_defaults(raw, schemas.DEFAULTS["cursos"], schemas.CURSOS)


# ---------------------------------------------------------------- reports

def _valid_payments(spark: SparkSession, base: str) -> DataFrame:
    """Distinct payments with a conforming amount above zero, amount as DECIMAL(10,2)."""
    p = _tables(spark, base)["pagos"].dropDuplicates(["id_pago"])
    return p.withColumn("amount", monto_value()).where(F.col("amount") > 0)


def student_payment_totals(spark: SparkSession, base: str) -> DataFrame:
    """Valid payments and their exact total per student id."""
    p = _valid_payments(spark, base).where(F.col("id_estudiante").isNotNull())
    return p.groupBy("id_estudiante").agg(
        F.count_distinct("id_pago").alias("payments"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"))


def enrolment_payment_status(spark: SparkSession, base: str) -> DataFrame:
    """Per student enrolled in a bootcamp: bootcamps, valid payments, their total, and ``paid``.

    Students with ``paid`` false are enrolled without any valid payment, the
    list to follow up.  Students are grouped on their id (re-imported rows
    count once) and joined to the per-student payment totals on the same key.
    """
    s = _tables(spark, base)["estudiantes"].where(F.col("id_bootcamp").isNotNull())
    enrolled = s.groupBy("id_estudiante").agg(F.count_distinct("id_bootcamp").alias("bootcamps"))
    j = enrolled.join(student_payment_totals(spark, base), "id_estudiante", "left")
    return j.select(
        "id_estudiante", "bootcamps",
        F.coalesce("payments", F.lit(0).cast("long")).alias("payments"),
        F.coalesce("total_amount", F.lit(0).cast("decimal(20,2)")).alias("total_amount"),
        F.col("payments").isNotNull().alias("paid"),
    )


def bootcamp_income(spark: SparkSession, base: str) -> DataFrame:
    """Per bootcamp and payment type: valid student payments and their total.

    A student belongs to the one existing bootcamp their rows name; payments of
    students with none, or with several, stand under a NULL bootcamp.
    """
    t = _tables(spark, base)
    member = (t["estudiantes"].join(t["bootcamps"].select("id_bootcamp"), "id_bootcamp", "left_semi")
              .groupBy("id_estudiante").agg(F.min("id_bootcamp").alias("id_bootcamp"), F.max("id_bootcamp").alias("_other"))
              .where(F.col("id_bootcamp") == F.col("_other")).drop("_other"))
    paid = _valid_payments(spark, base).where(F.col("id_estudiante").isNotNull())
    return paid.join(member, "id_estudiante", "left").groupBy("id_bootcamp", "tipo_pago").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(20,2)").alias("total_amount"))


def payments_by_month_and_method(spark: SparkSession, base: str) -> DataFrame:
    """Valid payments with a valid date: count and exact amount per month and method."""
    p = _valid_payments(spark, base).withColumn("_d", fecha_value()).where(F.col("_d").isNotNull())
    return p.groupBy(F.date_format("_d", "yyyy-MM").alias("pay_month"), "metodo_pago").agg(
        F.count_distinct("id_pago").alias("payments"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"))


def certificates_by_bootcamp(spark: SparkSession, base: str) -> DataFrame:
    """Certificates and certified students per bootcamp and issue year."""
    c = _tables(spark, base)["certificados"].dropDuplicates(["id_certificado"])
    return c.groupBy("id_bootcamp", F.year("fecha_emision").alias("issue_year")).agg(
        F.count_distinct("id_certificado").alias("certificates"),
        F.count_distinct("id_estudiante").alias("students"))


def bootcamp_enrolment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per bootcamp: distinct enrolled students and distinct certificates (zero when none)."""
    t = _tables(spark, base)
    students = t["estudiantes"].groupBy("id_bootcamp").agg(F.count_distinct("id_estudiante").alias("students"))
    certs = t["certificados"].groupBy("id_bootcamp").agg(F.count_distinct("id_certificado").alias("certificates"))
    return t["bootcamps"].select("id_bootcamp", "nombre") \
        .join(students, "id_bootcamp", "left").join(certs, "id_bootcamp", "left") \
        .select("id_bootcamp", "nombre", F.coalesce("students", F.lit(0)).alias("students"),
                F.coalesce("certificates", F.lit(0)).alias("certificates"))


def email_key(col: str = "email") -> Column:
    """An email compared without case or surrounding white space."""
    return F.lower(strip_ws(col))


def email_case_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Student emails equal up to case and surrounding spaces, carried by several students."""
    e = _tables(spark, base)["estudiantes"].where(F.col("email").isNotNull())
    return e.groupBy(email_key().alias("email_key")).agg(
        F.count_distinct("id_estudiante").alias("students"),
        F.count_distinct("email").alias("variants")).where(F.col("students") >= 2)


def teacher_course_load(spark: SparkSession, base: str) -> DataFrame:
    """Per teacher: courses taught, their declared sessions and bootcamps led."""
    t = _tables(spark, base)
    courses = t["cursos"].groupBy("id_profesor").agg(
        F.count(F.lit(1)).alias("courses"), F.sum("numero_sesiones").alias("sessions"))
    camps = t["bootcamps"].groupBy("id_profesor").agg(F.count(F.lit(1)).alias("bootcamps"))
    return t["profesores"].select("id_profesor").join(courses, "id_profesor", "left") \
        .join(camps, "id_profesor", "left").select(
            "id_profesor", F.coalesce("courses", F.lit(0)).alias("courses"),
            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
            F.coalesce("bootcamps", F.lit(0)).alias("bootcamps"))


def current_students(estudiantes: DataFrame) -> DataFrame:
    """One current row per student id out of re-imported versions.

    The export carries no load time, so the current version is the one with
    the most filled fields; ties go to the greatest row in column order, which
    makes the choice repeatable.  ``versions`` counts the distinct rows seen.
    """
    cols = [c for c in estudiantes.columns if c != "id_estudiante"]
    filled = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in cols])
    d = estudiantes.where(F.col("id_estudiante").isNotNull()).distinct()
    best = d.groupBy("id_estudiante").agg(
        F.max(F.struct(filled.alias("_filled"), *[F.col(c) for c in cols])).alias("_best"),
        F.count(F.lit(1)).alias("versions"))
    return best.select("id_estudiante", *[F.col(f"_best.{c}").alias(c) for c in cols], "versions")


def student_deduplication(spark: SparkSession, base: str) -> DataFrame:
    """Collapse re-imported students to one current row per id (see ``current_students``)."""
    return current_students(_tables(spark, base)["estudiantes"])


# ---------------------------------------------------------------- validated load

def _flag_rows(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with one boolean column per row-level and key-level rule."""
    out = {}
    for name, df in t.items():
        key = PK[name]
        if name in schemas.DEFAULTS:
            df = apply_defaults(df, schemas.DEFAULTS[name])
        df = df.withColumn("_raw", F.to_json(F.struct(*[F.col(c) for c in df.columns])))
        typed = schemas.TYPED_COLUMNS.get(name, {})
        type_bad = F.lit(False)
        for c in typed:
            conformed = monto_value(c) if c == "monto" else fecha_value(c)
            df = df.withColumn(f"_typed_{c}", conformed)
            type_bad = type_bad | (F.col(c).isNotNull() & F.col(f"_typed_{c}").isNull())
        not_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in schemas.NOT_NULL.get(name, [])],
                          F.lit(False))
        check = F.lit(False)
        for tab, col, pred in schemas.CHECKS:
            if tab == name:
                expr = pred.replace(col, f"_typed_{col}") if col in typed else pred
                check = check | ~F.coalesce(F.expr(expr), F.lit(True))
        varchar = reduce(lambda a, b: a | b, [
            F.coalesce(trimmed_length(c) > n, F.lit(False))
            for c, n in schemas.VARCHAR_LIMITS.get(name, {}).items()], F.lit(False))
        key_counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_key_rows"))
        df = df.join(key_counts, F.col(key).eqNullSafe(F.col("_k")), "left").drop("_k")
        unique = F.lit(False)
        for c in schemas.UNIQUE.get(name, []):
            vc = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias(f"_u_{c}")) \
                .agg(F.count(F.lit(1)).alias(f"_u_{c}_rows"))
            df = df.join(vc, F.col(c) == F.col(f"_u_{c}"), "left").drop(f"_u_{c}")
            unique = unique | F.coalesce(F.col(f"_u_{c}_rows") >= 2, F.lit(False))
        df = df.select(
            "*",
            (F.col(key).isNull() | (F.col("_key_rows") >= 2)).alias("r_primary_key"),
            not_null.alias("r_not_null"),
            unique.alias("r_unique"),
            check.alias("r_check"),
            varchar.alias("r_varchar"),
            type_bad.alias("r_type"),
        )
        out[name] = df
    return out


def _at_fault() -> Column:
    """Whether a flagged row breaks a rule by itself, references left aside."""
    return reduce(lambda a, b: a | b, [F.col(f"r_{r}") for r in RULES if r != "foreign_key"])


def _accepted_keys(flagged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Keys of the rows that pass every rule, references included.

    A row passing the row and key rules is still rejected when one of its
    non-NULL references names a parent that is missing or rejected, so
    rejection cascades along references; mutual references that stay inside
    accepted rows are fine.  All references of all tables form one edge table
    ``(child table, child key) -> (parent table, parent key)``.  Starting from
    the referenced keys that are not candidates, each round follows the edges
    from the newly rejected keys only (a breadth-first frontier), and stops
    when a round rejects nothing new.  Each round is one join and one count,
    with the rejected set checkpointed to keep lineage short.
    """
    nodes, edges = [], []
    for name, df in flagged.items():
        cand = df.where(~_at_fault())
        nodes.append(cand.select(F.lit(name).alias("t"), F.col(PK[name]).cast("long").alias("k")))
        for child, col, parent in schemas.FOREIGN_KEYS:
            if child == name:
                edges.append(cand.where(F.col(col).isNotNull()).select(
                    F.lit(name).alias("t"), F.col(PK[name]).cast("long").alias("k"),
                    F.lit(parent).alias("pt"), F.col(col).cast("long").alias("pk")))
    node_set = reliable_checkpoint(_union(nodes))
    edge_set = reliable_checkpoint(_union(edges))
    frontier = edge_set.select(F.col("pt").alias("t"), F.col("pk").alias("k")).distinct() \
        .join(node_set, ["t", "k"], "left_anti")
    rejected = reliable_checkpoint(frontier)
    while True:
        hit = edge_set.join(frontier.select(F.col("t").alias("pt"), F.col("k").alias("pk")),
                            ["pt", "pk"], "left_semi")
        newly = reliable_checkpoint(hit.select("t", "k").distinct().join(rejected, ["t", "k"], "left_anti"))
        if newly.isEmpty():
            break
        rejected = reliable_checkpoint(rejected.unionByName(newly))
        frontier = newly
    accepted = reliable_checkpoint(node_set.join(rejected, ["t", "k"], "left_anti"))
    return {name: accepted.where(F.col("t") == name).select(F.col("k").alias("_key")) for name in flagged}


def validate(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Apply every declared constraint to the enrolment tables together.

    Returns ``(accepted, rejected, report)``: accepted rows per table with
    conformed types; rejected rows as ``(table_name, row_id, row_json,
    reasons)``; and the per-rule report, 7 tables x 7 rules with zeros.  Every
    input row is either accepted or rejected.
    """
    flagged = {name: reliable_checkpoint(df) for name, df in _flag_rows(tables).items()}
    keys = _accepted_keys(flagged)
    accepted, rejected, report = {}, [], []
    for name, df in flagged.items():
        fk = F.lit(False)
        for child, col, parent in schemas.FOREIGN_KEYS:
            if child != name:
                continue
            ok = keys[parent].select(F.col("_key").alias(f"_ok_{col}"), F.lit(0).alias("_to")).distinct()
            # rows without a reference match nothing; a second key spreads them over the tasks
            df = df.withColumn("_from", F.when(F.col(col).isNull(), F.hash(PK[name])).otherwise(0))
            df = df.join(ok, (df[col] == ok[f"_ok_{col}"]) & (df["_from"] == ok["_to"]), "left").drop("_from", "_to")
            fk = fk | (F.col(col).isNotNull() & F.col(f"_ok_{col}").isNull())
        df = df.withColumn("r_foreign_key", fk)
        reasons = F.filter(F.array(*[F.when(F.col(f"r_{r}"), F.lit(r)) for r in RULES]),
                           lambda x: x.isNotNull())
        df = df.withColumn("_reasons", reasons)
        schema = schemas.ENROLMENT_RAW[name]
        cols = []
        for f in schema.fields:
            typed = schemas.TYPED_COLUMNS.get(name, {})
            if f.name in typed:
                cols.append(F.col(f"_typed_{f.name}").cast(typed[f.name]).alias(f.name))
            else:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        accepted[name] = df.where(F.size("_reasons") == 0).select(*cols)
        rejected.append(df.where(F.size("_reasons") > 0).select(
            F.lit(name).alias("table_name"), F.col(PK[name]).cast("long").alias("row_id"),
            F.col("_raw").alias("row_json"), F.col("_reasons").alias("reasons")))
        counts = df.agg(*[F.count_if(F.col(f"r_{r}")).alias(r) for r in RULES])
        report.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(r).alias("rule"),
                     F.col(r).cast("long").alias("rejected_rows")) for r in RULES
        ])).alias("v")).select("v.*"))
    return accepted, _union(rejected), _union(report)


def validated_load(spark: SparkSession, tables: dict[str, DataFrame], prefix: str = "enrolment_") -> DataFrame:
    """Validate and write: ``<prefix><table>`` per table, ``<prefix>rejected`` and ``<prefix>report``.

    Returns the written report.
    """
    accepted, rejected, report = validate(tables)
    for name, df in accepted.items():
        sources.write_table(df, f"{prefix}{name}")
    sources.write_table(rejected, f"{prefix}rejected")
    return sources.write_table(report, f"{prefix}report")


def enrolment_validated_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the seven enrolment tables under their declared constraints; returns the report."""
    # courses are read with the columns their file has, so that an omitted one gets its default
    return validated_load(spark, _tables(spark, base) | {"cursos": column_default(spark, base)})


def rejection_causes(tables: dict[str, DataFrame]) -> DataFrame:
    """For each key with a rejected row, the nearest row at fault: ``table_name, row_id, distance, cause_table, cause_id``.

    A row is at fault if it breaks a rule by itself or names a parent that
    doesn't exist; it is its own cause at distance 0.  Other rejected rows fell
    with a parent.  The search goes from the rows at fault to their children,
    level by level, so each row is met first on its shortest way; among equally
    near causes the smallest (table, id) counts.
    """
    rows = []
    for name, df in _flag_rows(tables).items():
        key = F.col(PK[name]).cast("long").alias("row_id")
        parents = [F.struct(F.lit(parent).alias("parent"), F.col(col).cast("long").alias("parent_id"))
                   for child, col, parent in schemas.FOREIGN_KEYS if child == name]
        rows.append(df.select(F.lit(name).alias("table_name"), key, _at_fault().alias("faulty"), F.array(*parents).alias("parents")))
    every = reliable_checkpoint(_union(rows).where(F.col("row_id").isNotNull()))
    node = ["table_name", "row_id"]
    references = reliable_checkpoint(every.select(*node, F.explode("parents").alias("p")).select(*node, "p.*")
                                     .where(F.col("parent_id").isNotNull()).distinct())
    to_parent = every.select(F.col("table_name").alias("parent"), F.col("row_id").alias("parent_id")).distinct()
    dangling = references.join(to_parent, ["parent", "parent_id"], "left_anti").select(*node)
    level = reliable_checkpoint(every.where("faulty").select(*node).unionByName(dangling).distinct().select(
        *node, F.lit(0).cast("long").alias("distance"), F.struct(F.col("table_name").alias("cause_table"), F.col("row_id").alias("cause_id")).alias("cause")))
    found = level
    while not level.isEmpty():
        above = level.select(F.col("table_name").alias("parent"), F.col("row_id").alias("parent_id"), "distance", "cause")
        level = reliable_checkpoint(references.join(above, ["parent", "parent_id"]).join(found.select(*node), node, "left_anti")
                                    .groupBy(*node).agg((F.min("distance") + 1).alias("distance"), F.min("cause").alias("cause")))
        found = reliable_checkpoint(found.unionByName(level))
    return found.select(*node, "distance", "cause.*")


def enrolment_rejection_causes(spark: SparkSession, base: str) -> DataFrame:
    """Trace every row that the validated load rejects to the nearest faulty row, to show which repairs matter."""
    return rejection_causes(_tables(spark, base) | {"cursos": column_default(spark, base)})


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MONTO_SQL = ("CASE WHEN regexp_full_match(trim(monto), '[+-]?[0-9]+(\\.[0-9]+)?') "
              "AND abs(round(TRY_CAST(trim(monto) AS DECIMAL(38,6)), 2)) <= 99999999.99 "
              "THEN round(TRY_CAST(trim(monto) AS DECIMAL(38,6)), 2) END")
_FECHA_SQL = ("CASE WHEN regexp_full_match(trim(fecha_pago), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
              "THEN TRY_CAST(trim(fecha_pago) AS DATE) END")

PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL".join(
    f"\nSELECT '{t}' AS table_name, {k} AS key_value, count(*) AS row_count FROM {t} "
    f"GROUP BY {k} HAVING count(*) >= 2 OR {k} IS NULL"
    for t, k in PK.items())

NOT_NULL_AUDIT_SQL = "\nUNION ALL".join(
    f"\nSELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in schemas.NOT_NULL.items() for c in cols)

UNIQUE_AUDIT_SQL = "\nUNION ALL".join(
    f"\nSELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS dup_value, count(*) AS row_count "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) >= 2"
    for t, cols in schemas.UNIQUE.items() for c in cols)

CHECK_AUDIT_SQL = """
SELECT 'cursos' AS table_name, 'duracion' AS column_name, id_curso AS row_id, CAST(duracion AS VARCHAR) AS bad_value
FROM cursos WHERE duracion <= 0
UNION ALL
SELECT 'cursos', 'numero_sesiones', id_curso, CAST(numero_sesiones AS VARCHAR) FROM cursos WHERE numero_sesiones < 0
UNION ALL
SELECT 'pagos', 'monto', id_pago, monto FROM pagos WHERE """ + _MONTO_SQL + """ <= 0"""

FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL".join(
    f"\nSELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
    f"{col} AS missing_id, count(*) AS row_count FROM {child} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {PK[parent]} FROM {parent} WHERE {PK[parent]} IS NOT NULL) "
    f"GROUP BY {col}"
    for child, col, parent in schemas.FOREIGN_KEYS)

VARCHAR_AUDIT_SQL = "\nUNION ALL".join(
    f"\nSELECT '{t}' AS table_name, '{c}' AS column_name, {PK[t]} AS row_id, "
    f"CAST(length(rtrim({c}, ' ')) AS INTEGER) AS char_length, {n} AS max_length "
    f"FROM {t} WHERE length(rtrim({c}, ' ')) > {n}"
    for t, limits in schemas.VARCHAR_LIMITS.items() for c, n in limits.items())

TYPE_CONFORMANCE_SQL = """
SELECT 'pagos' AS table_name, 'monto' AS column_name, id_pago AS row_id, monto AS raw_value
FROM pagos WHERE monto IS NOT NULL AND (""" + _MONTO_SQL + """) IS NULL
UNION ALL
SELECT 'pagos', 'fecha_pago', id_pago, fecha_pago
FROM pagos WHERE fecha_pago IS NOT NULL AND (""" + _FECHA_SQL + """) IS NULL"""

COLUMN_DEFAULT_SQL = """
SELECT id_curso, nombre, duracion, requiere_entrega, numero_sesiones, id_profesor FROM cursos"""

_VALID_PAYMENTS_SQL = """
p AS (SELECT DISTINCT * FROM pagos),
v AS (SELECT *, """ + _MONTO_SQL + """ AS amount, """ + _FECHA_SQL + """ AS d FROM p)"""

STUDENT_PAYMENT_TOTALS_SQL = "WITH" + _VALID_PAYMENTS_SQL + """
SELECT id_estudiante, count(DISTINCT id_pago) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM v WHERE amount > 0 AND id_estudiante IS NOT NULL GROUP BY id_estudiante"""

ENROLMENT_PAYMENT_STATUS_SQL = "WITH" + _VALID_PAYMENTS_SQL + """,
tot AS (SELECT id_estudiante, count(DISTINCT id_pago) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
        FROM v WHERE amount > 0 AND id_estudiante IS NOT NULL GROUP BY id_estudiante),
enr AS (SELECT id_estudiante, count(DISTINCT id_bootcamp) AS bootcamps
        FROM estudiantes WHERE id_bootcamp IS NOT NULL GROUP BY id_estudiante)
SELECT id_estudiante, bootcamps, coalesce(payments, 0) AS payments,
       coalesce(total_amount, CAST(0 AS DECIMAL(20,2))) AS total_amount, payments IS NOT NULL AS paid
FROM enr LEFT JOIN tot USING (id_estudiante)"""

BOOTCAMP_INCOME_SQL = "WITH" + _VALID_PAYMENTS_SQL + """,
named AS (SELECT DISTINCT id_estudiante, id_bootcamp FROM estudiantes SEMI JOIN bootcamps USING (id_bootcamp)),
one AS (SELECT id_estudiante, any_value(id_bootcamp) AS id_bootcamp FROM named GROUP BY 1 HAVING count(*) = 1)
SELECT id_bootcamp, tipo_pago, count(DISTINCT id_pago) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM v LEFT JOIN one USING (id_estudiante) WHERE amount > 0 AND id_estudiante IS NOT NULL GROUP BY ALL"""

PAYMENTS_BY_MONTH_AND_METHOD_SQL = "WITH" + _VALID_PAYMENTS_SQL + """
SELECT strftime(d, '%Y-%m') AS pay_month, metodo_pago, count(DISTINCT id_pago) AS payments,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM v WHERE amount > 0 AND d IS NOT NULL GROUP BY ALL"""

CERTIFICATES_BY_BOOTCAMP_SQL = """
SELECT id_bootcamp, CAST(year(fecha_emision) AS INTEGER) AS issue_year,
       count(DISTINCT id_certificado) AS certificates, count(DISTINCT id_estudiante) AS students
FROM (SELECT DISTINCT * FROM certificados) GROUP BY ALL"""

BOOTCAMP_ENROLMENT_COUNTS_SQL = """
SELECT b.id_bootcamp, b.nombre,
       (SELECT count(DISTINCT e.id_estudiante) FROM estudiantes e WHERE e.id_bootcamp = b.id_bootcamp) AS students,
       (SELECT count(DISTINCT c.id_certificado) FROM certificados c WHERE c.id_bootcamp = b.id_bootcamp) AS certificates
FROM bootcamps b"""

EMAIL_CASE_COLLISIONS_SQL = """
SELECT lower(trim(email)) AS email_key, count(DISTINCT id_estudiante) AS students, count(DISTINCT email) AS variants
FROM estudiantes WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id_estudiante) >= 2"""

TEACHER_COURSE_LOAD_SQL = """
SELECT p.id_profesor,
       (SELECT count(*) FROM cursos c WHERE c.id_profesor = p.id_profesor) AS courses,
       (SELECT CAST(coalesce(sum(numero_sesiones), 0) AS BIGINT) FROM cursos c
         WHERE c.id_profesor = p.id_profesor) AS sessions,
       (SELECT count(*) FROM bootcamps b WHERE b.id_profesor = p.id_profesor) AS bootcamps
FROM profesores p"""
