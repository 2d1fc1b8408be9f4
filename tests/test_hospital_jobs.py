"""Tests for the tables and files written by the hospital jobs."""

from tablewright.plans.hospital import inserts
from tablewright.plans.hospital.load import export_without_ids, load_hospital_files
from tablewright.plans.hospital.normalize import DEFAULT_RUN_TIME, normalize_hospital
from tablewright.plans.hospital.schema import HOSPITAL_FORMAT
from tablewright.sources.store import open_store
from tablewright.sources.tables import InputTables, read_table
from tests.support import to_multiset, to_table_multisets


def test_load_regenerates_ids_across_multiple_part_files(
    spark, configure, dirty_dir, tmp_path
):
    raw_df = read_table(spark, dirty_dir, "raw_encounters")
    tables = normalize_hospital(raw_df, DEFAULT_RUN_TIME)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export_without_ids(raw_df, DEFAULT_RUN_TIME, str(tmp_path / "csv"), part_rows=150)
    loaded = load_hospital_files(
        open_store(spark, tmp_path / "store"), str(tmp_path / "csv")
    )

    assert all(
        len(list(tmp_path.glob(f"csv/*/{name}/part-*"))) > 1
        for name in ("pacientes", "citas_medicas")
    )
    assert to_table_multisets(loaded) == {
        name: to_multiset(
            [None if value == "" else value for value in row] for row in df.collect()
        )
        for name, df in tables.items()
    }


def test_insert_stays_deduplicates_overlapping_batches(spark, dirty_dir, tmp_path):
    inputs = InputTables(spark, dirty_dir)
    store = inserts.create_admissions(
        open_store(spark, tmp_path), inputs["raw_encounters"], DEFAULT_RUN_TIME
    )
    for stays_df in (inputs["ward_stays"].filter("stay_id < 70"), inputs["ward_stays"]):
        store = inserts.insert_stays(store, stays_df, inputs["ward_rooms"])

    stay_count = inputs["ward_stays"].distinct().count()
    rejected_count = store[inserts.STAY_LOG.refused].count()
    admission_ids = [
        row.id_ingreso for row in store["ingresos_hospitalarios"].collect()
    ]
    assert store[inserts.STAY_LOG.name].count() == stay_count
    assert rejected_count > 0
    assert sorted(admission_ids) == list(
        range(1, inputs["raw_encounters"].count() + stay_count - rejected_count + 1)
    )


def test_prescription_and_line_inserts_are_idempotent(spark, dirty_dir, tmp_path):
    inputs = InputTables(spark, dirty_dir)

    def insert_batch(store):
        store = inserts.insert_prescriptions(store, inputs["ward_stays"])
        return inserts.insert_prescription_lines(
            store, inputs["medication_orders"], inputs["formulary"]
        )

    first_run_store = insert_batch(open_store(spark, tmp_path))
    inserted_rows = (
        first_run_store[inserts.ORDER_LOG.name]
        .filter("outcome = 'inserted'")
        .orderBy("order_no")
        .collect()
    )
    assert to_multiset(first_run_store["detalles_recetas"]) == to_multiset(
        (n, *row[2:]) for n, row in enumerate(inserted_rows, start=1)
    )
    assert to_table_multisets(insert_batch(first_run_store)) == to_table_multisets(
        first_run_store
    )
