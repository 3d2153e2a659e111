"""Tests for streaming jobs with late and duplicate rows. Queries are stopped and restarted between input batches."""

import uuid
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from formwide.sources import files
from formwide.sources.store import Store, Table
from formwide.streaming import activity, answers, validation
from formwide.streaming.runner import start_store_stream, read_table_stream
from tests.example_study import make_history_response, make_timestamp, make_response
from tests.support import rows, write_table


class StreamingHarness:
    """Manages the source directories that tests write to and the store that a streaming job builds from them."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.store_folder = str(root / "store")

    def stream(self, table_name="form_responses", files_per_batch=None):
        (self.root / table_name).mkdir(exist_ok=True)
        return read_table_stream(
            self.spark, str(self.root / table_name), table_name, files_per_batch
        )

    def deliver(self, records, table_name="form_responses"):
        (self.root / table_name).mkdir(exist_ok=True)
        staging_path = self.root / f"{uuid.uuid4().hex}.parquet"
        write_table(staging_path, table_name, records)
        staging_path.rename(self.root / table_name / staging_path.name)

    def run(self, job, *args, deliveries):
        for records in deliveries:
            self.deliver(records)
            job(self.stream(), *args, self.store_folder).awaitTermination()

    def rows(self, table, *columns):
        return rows(Store(self.spark, self.store_folder).read(table), *columns)


@pytest.fixture
def inbox(spark, tmp_path) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path)


def make_saved_response(response_id, form_id, saved_at, val="1"):
    return make_response(response_id, form_id, 107, val, saved_at=saved_at)


def test_late_response_with_lower_id_does_not_overwrite_cell(example, inbox):
    first_batch = [
        make_response(5, 10, 107, "12"),
        make_response(6, 10, 106, "hier"),
        make_response(7, 13, 107, "other form type"),
    ]
    second_batch = [
        make_response(4, 10, 107, "late"),
        make_response(8, 10, 106, None),
        make_response(9, 20, 104, None, "web"),
        first_batch[1],
    ]
    inbox.run(answers.maintain_cells, example, deliveries=[first_batch, second_batch])
    assert inbox.rows(
        answers.CURRENT_CELLS, "form_id", "input_id", "response_id", "value", "detail"
    ) == [
        (10, 106, 8, "", ""),
        (10, 107, 5, "12", ""),
        (20, 104, 9, "Autre (précisez) :", "web"),
    ]


def test_running_query_processes_one_file_per_micro_batch(example, inbox):
    stream_df = inbox.stream(files_per_batch=1)
    query = answers.maintain_cells(
        stream_df, example, inbox.store_folder, trigger="100 milliseconds"
    )
    try:
        for response_id in (2, 1):
            inbox.deliver(
                [make_response(response_id, 10, 107, f"answer {response_id}")]
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert inbox.rows(answers.CURRENT_CELLS, "value") == [("answer 2",)]
    assert Store(inbox.spark, inbox.store_folder).last_batch == 1


def test_late_response_with_lower_id_shifts_slots(example, inbox):
    first_batch = [
        make_history_response(5, 11, "epi_name_1", "b"),
        make_history_response(6, 11, "EPI_NAME_1", "c"),
    ]
    inbox.run(answers.maintain_slots, example, deliveries=[first_batch, first_batch])
    assert inbox.rows(answers.CURRENT_SLOTS, "slots", "overflow") == [
        (["b", "c"], False)
    ]
    late_batch = [
        make_history_response(1, 11, "epi_name_1", "a"),
        make_history_response(2, 11, "epi_name_2", "d"),
    ]
    inbox.run(answers.maintain_slots, example, deliveries=[late_batch])
    assert inbox.rows(answers.CURRENT_SLOTS, "slots", "overflow") == [
        (["a", "b"], True),
        (["d", ""], False),
    ]


def test_validation_records_each_response_once_with_first_failed_check(example, inbox):
    invalid_responses = {
        make_response(1, None, 999): "unknown_form",
        make_response(2, 10, 112): "unknown_input",
        make_response(3, 13, 106, "hier"): "wrong_form_type",
        make_response(4, 10, 106, "hier", "x"): "bad_date",
        make_response(5, 10, 108, "hier", "x"): "stray_detail",
    }
    valid_response = make_response(6, 10, 106, " ", "")
    inbox.run(
        validation.maintain_validation,
        example,
        deliveries=[
            [*invalid_responses, valid_response, valid_response],
            [*invalid_responses, valid_response],
        ],
    )
    assert inbox.rows(validation.QUARANTINE) == [
        (*row, status) for row, status in invalid_responses.items()
    ]
    assert inbox.rows(validation.ACCEPTED) == [(*valid_response, "accepted")]


def test_late_rows_update_daily_activity_by_event_date(example, inbox):
    first_batch = [
        make_saved_response(1, 10, make_timestamp(1, 23, 59)),
        make_saved_response(2, 10, make_timestamp(2, 0)),
        make_saved_response(3, 10, None),
    ]
    late_batch = [
        first_batch[0],
        make_saved_response(4, 10, make_timestamp(1, 8), ""),
        make_saved_response(5, 20, make_timestamp(1, 9)),
        make_saved_response(6, None, make_timestamp(1, 9), None),
    ]
    inbox.run(
        activity.maintain_daily_activity, example, deliveries=[first_batch, late_batch]
    )
    assert inbox.rows(activity.DAILY_ACTIVITY) == [
        (date(2021, 3, 1), None, 1, 1, 0),
        (date(2021, 3, 1), 1, 3, 1, 2),
        (date(2021, 3, 2), 1, 1, 0, 1),
    ]


def test_late_response_merges_two_sessions(inbox):
    first_batch = [
        make_saved_response(1, 10, make_timestamp(1, 9)),
        make_saved_response(2, 10, make_timestamp(1, 10)),
        make_saved_response(3, 10, make_timestamp(1, 10, 30, 1)),
    ]
    inbox.run(activity.maintain_sessions, deliveries=[first_batch])
    assert inbox.rows(activity.SESSIONS, "n_responses") == [(1,)] * 3
    inbox.run(
        activity.maintain_sessions,
        deliveries=[
            [first_batch[0], make_saved_response(4, 10, make_timestamp(1, 9, 30))]
        ],
    )
    sessions = inbox.rows(activity.SESSIONS)
    assert [((end - start).seconds, count) for _, start, end, count in sessions] == [
        (3_600, 3),
        (0, 1),
    ]


def test_responses_can_arrive_before_their_form(inbox):
    early_responses = [
        make_saved_response(1, 10, make_timestamp(2, 9)),
        make_saved_response(2, 10, make_timestamp(2, 9, 0, 1)),
        make_saved_response(3, 10, make_timestamp(1, 8, 59)),
    ]
    forms = [
        (form_id, 1, 1, None, 0, created_at)
        for form_id, created_at in (
            (10, make_timestamp(1, 9)),
            (20, make_timestamp(5, 9)),
        )
    ]
    undated_form = (30, 1, 1, None, 0, None)
    for new_forms, new_responses in (
        ([], early_responses),
        ([*forms, undated_form], early_responses),
        (forms, [make_saved_response(4, 10, make_timestamp(1, 9))]),
    ):
        inbox.deliver(new_forms, "forms")
        inbox.deliver(new_responses)
        activity.maintain_new_forms(
            inbox.stream("forms"), inbox.stream(), inbox.store_folder
        ).awaitTermination()
    answered_form, unanswered_form = inbox.rows(activity.NEW_FORMS)
    assert answered_form[2:] == (2, answered_form[1], False)
    assert unanswered_form[2:] == (0, None, True)
    assert inbox.rows(activity.EARLY_SAVES) == []


@pytest.mark.parametrize("after_publishing", [False, True])
def test_batch_is_committed_exactly_once_after_crash(
    inbox, monkeypatch, after_publishing
):
    ids_table = Table("ids", "id bigint")
    original_write_text = files.write_text

    def run_query():
        stream_df = inbox.stream().dropDuplicates(["id"])
        start_store_stream(
            stream_df,
            inbox.store_folder,
            lambda update, batch_df: update.append(ids_table, batch_df),
            None,
        ).awaitTermination()

    def simulate_crash(*args):
        if after_publishing:
            original_write_text(*args)
        raise InterruptedError

    inbox.deliver([make_response(1, 10, 107)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_text", simulate_crash)
        run_query()
    run_query()
    assert inbox.rows(ids_table) == [(1,)]
    inbox.deliver([make_response(1, 10, 107), make_response(2, 10, 107)])
    run_query()
    assert inbox.rows(ids_table) == [(1,), (2,)]


def test_stale_and_duplicate_responses_write_no_data_files(
    spark, example, inbox, large
):
    same_cell_responses = [
        make_response(response_id, 10, 107, str(response_id))
        for response_id in range(10, 40)
    ]
    inbox.run(
        answers.maintain_cells,
        example,
        deliveries=[[*same_cell_responses, make_response(9, 20, 107, "once")]],
    )
    files_before = (
        Store(spark, inbox.store_folder).read(answers.CURRENT_CELLS).inputFiles()
    )
    inbox.run(
        answers.maintain_cells,
        example,
        deliveries=[[*same_cell_responses, make_response(1, 20, 107, "late")]],
    )
    assert set(
        Store(spark, inbox.store_folder).read(answers.CURRENT_CELLS).inputFiles()
    ) == set(files_before)
    assert inbox.rows(answers.CURRENT_CELLS, "form_id", "response_id", "value") == [
        (10, 39, "39"),
        (20, 9, "once"),
    ]


def test_validation_deduplicates_boundary_and_null_ids_without_streaming_state(
    example, inbox, large
):
    first_ids = [-(2**63), -1, 0, 63, 63, 64, None]
    later_ids = [-64, -1, 1, 1, 63, 65, 2**63 - 1, None]
    for ids in (first_ids, later_ids, first_ids + later_ids):
        inbox.deliver([make_response(response_id, 10, 107, "1") for response_id in ids])
        query = validation.maintain_validation(
            inbox.stream(), example, inbox.store_folder
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    assert Counter(inbox.rows(validation.ACCEPTED, "response_id")) == {
        (response_id,): 1 for response_id in first_ids + later_ids
    }


def test_checkpoint_with_stateful_deduplication_is_rejected(example, inbox):
    inbox.deliver([make_response(1, 10, 107)])
    stateful_df = inbox.stream().dropDuplicates(["id"])
    start_store_stream(
        stateful_df, inbox.store_folder, lambda _, batch_df: batch_df.count(), None
    ).awaitTermination()
    with pytest.raises(StreamingQueryException, match="STATEFUL_OPERATOR_NOT_MATCH"):
        inbox.run(
            validation.maintain_validation,
            example,
            deliveries=[[make_response(1, 10, 107)]],
        )


def test_activity_jobs_deduplicate_responses_without_streaming_state(
    spark, example, inbox
):
    first = make_saved_response(63, 10, make_timestamp(1, 9))
    second = make_saved_response(62, 10, make_timestamp(1, 9, 5))
    jobs = {
        activity.DAILY_ACTIVITY: lambda folder: activity.maintain_daily_activity(
            inbox.stream(), example, folder
        ),
        activity.SESSIONS: lambda folder: activity.maintain_sessions(
            inbox.stream(), folder
        ),
    }
    for records, expected_count in (([first, first], 1), ([second, first, second], 2)):
        inbox.deliver(records)
        for table, start_query in jobs.items():
            query = start_query(folder := f"{inbox.store_folder}/{table.name}")
            query.awaitTermination()
            assert not query.lastProgress.stateOperators
            assert rows(Store(spark, folder).read(table), "n_responses") == [
                (expected_count,)
            ]
