"""Streamed verdicts against a literal reading of the rules that takes one event at a time, however the streams are cut."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from table_checks import data_dir
from test_replay import Site
from voxtally.operators.votelog import distinct_actions
from voxtally.sources.tables import Tables
from voxtally.streaming.jobs import stream_vote_verdicts


def one_at_a_time(t: Tables) -> dict:
    """{action: (end of voting, reason)}; an answer missing from an accepted list is gone for good."""
    site, out = Site(t), {}
    events = [(e.submitted_utc, 0, e.edit_id, e) for e in t.poll_edits.collect()]
    events += [(a.action_utc, 1, a.action_id, a) for a in distinct_actions(t.vote_actions).collect()]
    for _, kind, number, event in sorted(events, key=lambda e: e[:3]):
        if kind:
            out[number] = (site.polls.get(event.poll_id, {}).get("voting_end_utc"), site.act(event))
        elif site.edit(Row(**(event.asDict() | {"answers": None}))) is None and event.answers is not None:
            listed = {a.answer_id for a in event.answers if a}
            site.answers = {a: v for a, v in site.answers.items() if v[0] != event.poll_id or a in listed}
    return out


def found(rows) -> dict:
    rows = rows.collect()
    assert len({r.action_id for r in rows}) == len(rows)
    return {r.action_id: (r.voting_end_utc, r.reject_reason) for r in rows}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_verdicts_in_one_batch(spark, dataset):
    assert found(stream_vote_verdicts(spark, data_dir(dataset))) == one_at_a_time(Tables(spark, data_dir(dataset)))
