"""Physical plan shape: narrow cleaners, pushed filters, no Python outside workbook decoding."""

from clinark import runs

from .helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaners_do_not_shuffle_and_push_filters(spark):
    folder = data_dir("sf0.001")
    for name in ("clean_medications", "clean_conditions", "clean_encounters", "clean_symptoms",
                 "clean_patient_gender"):
        plan = _plan(getattr(runs, name)(spark, folder))
        assert "Exchange" not in plan, name
    meds = _plan(runs.clean_medications(spark, folder))
    pushed = meds.split("PushedFilters: ")[1]
    assert "IsNotNull(START)" in pushed and "IsNotNull(STOP)" in pushed


def test_no_python_in_query_plans(spark):
    folder = data_dir("sf0.001")
    for name in ("combine_tables", "wide_table", "race_gender_share_rows", "symptom_scores",
                 "distinct_values", "duplicate_key_rows", "row_index", "train_test_split"):
        plan = _plan(getattr(runs, name)(spark, folder))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow"):
            assert python_node not in plan, (name, python_node)


def test_reports_prune_wide_columns(spark):
    # Cleaners that drop incomplete rows must read every column; encounters
    # only test their ids, so a report reads none of their descriptive columns.
    plan = _plan(runs.race_gender_share_rows(spark, data_dir("sf0.001")))
    for unused in ("ENCOUNTERCLASS", "ORGANIZATION", "REASONDESCRIPTION", "BASE_ENCOUNTER_COST"):
        assert unused not in plan, unused


def test_ids_are_packed_for_the_draft_joins(spark):
    assert "unhex(" in _plan(runs.null_safe_outer_chain(spark, data_dir("sf0.001")))


def test_patient_joins_run_as_left_outer_joins(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = runs.wide_table(spark, data_dir("sf0.001"))
        plan = df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("SortMergeJoin [patient_id") >= 1
    assert "LeftOuter" in plan and "LeftAnti" in plan


def test_hot_patient_partition_is_split(spark):
    from clinark.plans import cleaning, combine
    from clinark.schemas import RAW_TABLES

    from .factories import medication, patient, raw

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # One made-up patient owns almost every prescription.
        meds = ([medication("hot", f"e{i % 50}", CODE=i) for i in range(4000)]
                + [medication(f"p{i}", f"x{i}") for i in range(200)])
        tables = dict(medications=meds,
                      patients=[patient("hot")] + [patient(f"p{i}") for i in range(200)],
                      patient_gender=[{"Id": f"p{i}", "GENDER": "F"} for i in range(200)])
        cleaned = {n: cleaning.CLEANERS[n](raw(spark, n, tables.get(n, []))) for n in RAW_TABLES}
        wide = combine.combine_cleaned(cleaned)
        assert len(wide.collect()) == 4200
        final = wide._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert "SortMergeJoin(skew=true) [patient_id" in final


def test_single_partition_steps_only_see_aggregated_rows(spark):
    # Everything funnelled into one partition must already be reduced to one
    # row per group (or be a bounded top-k), never raw table rows.
    names = ["first_rows", "race_gender_share_rows", "race_gender_share_patients", "row_index",
             "train_test_split", "distinct_values", "table_profile", "wide_null_counts",
             "symptom_threshold_rate_rows", "symptom_threshold_rate_patients", "distinct_patients",
             "medications_over_time", "duplicate_row_count", "duplicate_key_count",
             "raw_null_counts", "negative_value_counts", "exact_median_income",
             "approx_median_income", "join_outcome_counts"]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for name in names:
            lines = _plan(getattr(runs, name)(spark, data_dir("sf0.001"))).splitlines()
            for i, line in enumerate(lines):
                if "Exchange SinglePartition" in line:
                    below = lines[i + 1]
                    assert "HashAggregate" in below or "ObjectHashAggregate" in below \
                        or "TakeOrderedAndProject" in below, (name, below)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
