from drainfeed.__main__ import build_parser, main
from tests.support import hex_uuid, uuid, write_source


def test_job_parameters_become_typed_options():
    options = build_parser().parse_args(
        "delivery_retry_report --source in --max-wait 0.5 --retries 2".split()
    )
    assert (options.max_wait, options.retries, options.first_wait) == (0.5, 2, 1.0)


def test_report_reads_state_written_by_previous_job(spark, tmp_path, output):
    task = {"staging_id": 1, "task_uuid": hex_uuid(1), "feed_status": "HOLD"}
    inspection = {
        "inspectionid": "a",
        "project_sid": uuid(1),
        "inspection_type": "MACP",
        "feed_status": "NEW",
    }
    source = write_source(tmp_path, task_staging=[task], inspection_feed=[inspection])
    path_args = ["--source", source, "--output-dir", output]
    result_path = str(tmp_path / "result")
    main(["ship_projects", *path_args, "--due-statuses", "NEW", "hold"])
    main(
        [
            "inspections_to_send",
            *path_args,
            "--city",
            "Elmford",
            "--save-to",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).select("inspectionid", "city").collect() == [
        ("a", "Elmford")
    ]
