"""Physical plans: no Python in table audits, filters and column pruning at the scan,
no window over all rows of a class in the split."""

import pytest

from tableaudit.plans import baseline, loan_audit, loan_cleaning


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [loan_audit.missing_values, loan_audit.outliers_iqr, loan_audit.column_profile,
                                 loan_audit.target_leakage, loan_cleaning.quality_summary])
def test_table_audits_stay_in_the_jvm(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_label_filter_and_pruning_reach_the_scan(spark, sf0001):
    text = plan_text(loan_audit.iqr_bounds(spark, sf0001))
    assert "PushedFilters: [IsNotNull(loan_status)]" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "loan_applications" in line]
    assert scan
    for line in scan:
        assert "applicant_ref" not in line and "notes" not in line


def test_split_ranks_only_one_bucket(spark, sf0001):
    df = baseline.stratified_split(spark, sf0001)
    text = plan_text(df)
    # Rows are ranked only within (class, hash bucket); the other windows run over the
    # per-class and per-bucket count tables.
    ranking = [line for line in text.splitlines() if "Window [row_number()" in line and "_h1" in line]
    assert ranking
    for line in ranking:
        assert "_b#" in line.split("windowspecdefinition(")[1], line


def _jobs_for(spark, group, action):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        action()
    finally:
        sc.setJobGroup("", "")
    return len(sc.statusTracker().getJobIdsForGroup(group))


def _wide_counts(spark, width):
    from tableaudit.operators import cleaning
    from tableaudit.plans.loan_cleaning import table_quality
    from tableaudit.plans.tables import TableAudit

    # Made-up wide table: numeric columns with gaps and outliers, one text column, a label.
    cols = ", ".join(f"c{i} double" for i in range(width))
    rows = [tuple([float((r * (i + 3)) % 17) if (r + i) % 9 else None for i in range(width)]
                  + [f"t{r % 4}", "y" if r % 3 else "n"]) for r in range(60)]
    df = spark.createDataFrame(rows, f"{cols}, txt string, label string")
    audit = TableAudit(df, "wide", "label")
    n_quality = _jobs_for(spark, f"q{width}", lambda: table_quality(audit).collect())
    n_clean = _jobs_for(spark, f"c{width}", lambda: cleaning.clean(df).table.collect())
    return n_quality, n_clean


def test_no_job_per_column(spark):
    # Ten times the columns may shift a few adaptive re-planning decisions (broadcast or
    # not), but must not add jobs per column: 36 more columns stay well under 36 more jobs.
    narrow, wide = _wide_counts(spark, 4), _wide_counts(spark, 40)
    for a, b in zip(narrow, wide):
        assert b - a < 9, (narrow, wide)


def test_the_five_checks_share_their_passes(spark):
    from tableaudit.plans.loan_cleaning import table_quality
    from tableaudit.plans.tables import TableAudit

    # Made-up rows that count how often they are read.
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(200).selectExpr("id % 17 as a", "cast(id % 5 as double) as b", "concat('t', id % 4) as c",
                                       "id % 2 = 0 as d", "if(id % 3 = 0, 'y', 'n') as label")
    table = rows.mapInArrow(counted, rows.schema)
    assert table_quality(TableAudit(table, "t", "label")).count() == 5
    assert read.value <= 7 * 200
