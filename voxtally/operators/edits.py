"""Poll create/update submissions applied in order, with validation against the state they see.

An update sees the poll as the earlier *accepted* edits of the same poll left
it, and whether it is accepted depends on what it sees.  So all edits of a
poll, its stored state and the rights that its editors could need are brought
together in one row, and one pass over the edits, in order, keeps the poll's
state.  Everything that joins and groups is Spark's; the pass itself is
``fold_edits``.

Edits may carry the poll's desired answers.  Where they are wanted
(``answers`` of ``edit_outcomes``), the pass keeps them as part of the state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.operators.access import MODERATE, READ, public_groups, user_grants, with_system_flag

EDIT_RESULT_COLUMNS = ["edit_id", "poll_id", "reject_reason", "name", "description", "group_id", "author_user_id",
                       "hide_results", "voting_end_utc", "last_updated_utc"]
FIELDS = ["name", "description", "group_id", "author_user_id", "hide_results", "voting_end_utc"]

_ANSWERS = pa.list_(pa.struct([("answer_id", pa.string()), ("name", pa.string())]))
_OUTCOMES = pa.list_(pa.struct([
    ("edit_id", pa.int64()), ("submitted", pa.int64()), ("creates", pa.bool_()), ("reject_reason", pa.string()), ("name", pa.string()),
    ("description", pa.string()), ("group_id", pa.int64()), ("author_user_id", pa.int64()), ("hide_results", pa.bool_()),
    ("voting_end_utc", pa.int64()), ("created", _ANSWERS), ("renamed", _ANSWERS), ("dropped", pa.list_(pa.string()))]))
_OUTCOMES_DDL = ("array<struct<edit_id:bigint,submitted:bigint,creates:boolean,reject_reason:string,name:string,description:string,"
                 "group_id:bigint,author_user_id:bigint,hide_results:boolean,voting_end_utc:bigint,"
                 "created:array<struct<answer_id:string,name:string>>,renamed:array<struct<answer_id:string,name:string>>,dropped:array<string>>>")


def _as_uuid(h: str) -> str:
    return "-".join((h[:8], h[8:12], h[12:16], h[16:20], h[20:32]))


def fresh_poll_id(edit_id: Column) -> Column:
    """A stable lower-case 8-4-4-4-12 id for the poll an accepted create makes (same edit, same id)."""
    h = F.sha2(F.concat(F.lit("poll-create:"), edit_id.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _reject_reason(edit: dict, state: dict, poll: dict) -> str | None:
    """The first failing rule for an edit that would leave the poll in ``state``."""
    group, actor = state["group_id"], edit["actor_user_id"]
    if not state["name"]:
        return "name_missing"
    if group not in poll["groups"]:
        return "group_missing"
    if edit["is_system"] or not (poll["groups"][group] or (READ, group, actor) in poll["rights"]):
        return "no_permission"
    if state["author_user_id"] != actor and (MODERATE, group, actor) not in poll["rights"]:
        return "not_author"
    return None


def _answer_changes(edit: dict, answers: dict[str, str]) -> dict:
    """What the edit's desired answers change, applied to ``answers`` (id to name) too.

    A list with a nameless element, or with an id that the poll doesn't have,
    changes nothing.  An id listed twice gets its last name.
    """
    wanted = edit["answers"]
    if wanted is None or any(not a or not a["name"] or a["answer_id"] != "NEW" and a["answer_id"] not in answers for a in wanted):
        return {"created": [], "renamed": [], "dropped": []}
    created = {_as_uuid(hashlib.sha256(f"answer-create:{edit['edit_id']}:{i}".encode()).hexdigest()): a["name"]
               for i, a in enumerate(wanted, 1) if a["answer_id"] == "NEW"}
    renamed = {a["answer_id"]: a["name"] for a in wanted if a["answer_id"] != "NEW"}
    dropped = [a for a in answers if a not in renamed]
    answers.clear()
    answers.update(renamed | created)
    pairs = lambda names: [{"answer_id": a, "name": n} for a, n in names.items()]
    return {"created": pairs(created), "renamed": pairs(renamed), "dropped": dropped}


def fold_edits(poll: dict) -> list[dict]:
    """The outcome of each edit of one poll, in order.

    ``poll`` has its ``stored`` fields (None where it doesn't exist), its
    ``edits``, the ``groups`` they could need (existing ones; True where
    everybody may read), the editors' ``rights`` and its ``answers``.
    """
    state, answers, out = poll["stored"], dict(poll["answers"]), []
    for edit in poll["edits"]:
        result = {"edit_id": edit["edit_id"], "submitted": edit["submitted"], "creates": edit["creates"], "reject_reason": "poll_missing"}
        out.append(result)
        if edit["creates"]:
            state = {f: edit[f] for f in FIELDS} | {"description": edit["description"] or ""}
        elif state is None:
            continue
        seen = {f: state[f] if edit[f] is None else edit[f] for f in FIELDS}
        if edit["clear_voting_end"] and not edit["creates"]:
            seen["voting_end_utc"] = None
        if seen["author_user_id"] is None or seen["author_user_id"] <= 0:
            seen["author_user_id"] = edit["actor_user_id"]
        seen["hide_results"] = bool(seen["hide_results"]) and seen["voting_end_utc"] is not None
        result["reject_reason"] = _reject_reason(edit, seen, poll)
        if result["reject_reason"] is None:
            state = seen
            result |= seen | _answer_changes(edit, answers)
    return out


def _folded(stored: pa.Array, edits: pa.Array, groups: pa.Array, rights: pa.Array, answers: pa.Array) -> pa.Array:
    rows = zip(stored.to_pylist(), edits.to_pylist(), groups.to_pylist(), rights.to_pylist(), answers.to_pylist())
    return pa.array([fold_edits({
        "stored": s, "edits": e, "groups": {x["group_id"]: x["public"] for x in g or ()},
        "rights": {(x["permission"], x["group_id"], x["user_id"]) for x in r or ()},
        "answers": {x["answer_id"]: x["name"] for x in a or ()}}) for s, e, g, r, a in rows], _OUTCOMES)


def edit_outcomes(edits: DataFrame, polls: DataFrame, groups: DataFrame, users: DataFrame, grants: DataFrame,
                  answers: DataFrame | None = None) -> DataFrame:
    """One row per edit: ``edit_id``, ``poll_id``, ``submitted_utc``, ``creates``, ``reject_reason``, the poll's fields after
    an accepted edit, and the answers it ``created``, ``renamed`` and ``dropped`` (null without ``answers``).

    All edits of one poll are handled by one task; the rights it is given
    number its editors times the groups that it was in.
    """
    spelled = edits.withColumn("voting_end_utc", F.unix_micros("voting_end_utc")).withColumn("submitted", F.unix_micros("submitted_utc"))
    keyed = (with_system_flag(spelled, users, user_col="actor_user_id")
             .withColumn("creates", F.col("poll_id").isNull()).withColumn("_poll", F.coalesce("poll_id", fresh_poll_id(F.col("edit_id")))))
    fields = ["submitted", "edit_id", "creates", "actor_user_id", "is_system", *FIELDS, "clear_voting_end", "answers"]
    lists = keyed.groupBy("_poll").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("edits"))
    stored = (polls.withColumn("voting_end_utc", F.unix_micros("voting_end_utc"))
              .select(F.col("poll_id").alias("_poll"), F.struct(*FIELDS).alias("stored")))

    possible = (keyed.select("_poll", "group_id").unionByName(
        stored.select("_poll", "stored.group_id").join(keyed.select("_poll"), "_poll", "left_semi")).distinct()
        .join(groups.select("group_id").distinct(), "group_id")
        .join(public_groups(grants).withColumn("public", F.lit(True)), "group_id", "left")
        .withColumn("public", F.coalesce("public", F.lit(False))))
    named = (user_grants(grants, READ).withColumn("permission", F.lit(READ))
             .unionByName(user_grants(grants, MODERATE).withColumn("permission", F.lit(MODERATE))))
    editors = keyed.select("_poll", F.col("actor_user_id").alias("user_id")).distinct()
    rights = editors.join(possible.select("_poll", "group_id"), "_poll").join(named, ["group_id", "user_id"])

    own = (answers.select(F.col("poll_id").alias("_poll"), F.struct("answer_id", "name").alias("a")).groupBy("_poll").agg(F.collect_list("a").alias("stored_answers"))
           if answers is not None else None)
    rows = (lists.join(stored, "_poll", "left")
            .join(possible.groupBy("_poll").agg(F.collect_list(F.struct("group_id", "public")).alias("groups")), "_poll", "left")
            .join(rights.groupBy("_poll").agg(F.collect_list(F.struct("permission", "group_id", "user_id")).alias("rights")), "_poll", "left"))
    rows = rows.join(own, "_poll", "left") if own is not None else rows.withColumn(
        "stored_answers", F.lit(None).cast("array<struct<answer_id:string,name:string>>"))
    fold = F.arrow_udf(_folded, _OUTCOMES_DDL)
    return (rows.select(F.col("_poll").alias("poll_id"), F.inline(fold("stored", "edits", "groups", "rights", "stored_answers")))
            .withColumn("voting_end_utc", F.timestamp_micros("voting_end_utc"))
            .withColumn("submitted_utc", F.timestamp_micros("submitted")).drop("submitted"))


def edited_polls(polls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The polls table after every accepted edit, with the created polls appended."""
    accepted = outcomes.filter(F.col("reject_reason").isNull())
    edited = [*FIELDS, "last_updated_utc"]
    last = (accepted.withColumn("last_updated_utc", F.col("submitted_utc")).groupBy("poll_id")
            .agg(F.max_by(F.struct(*edited), F.struct("submitted_utc", "edit_id")).alias("_new"),
                 F.min(F.when(F.col("creates"), F.col("submitted_utc"))).alias("_made")))
    cols = [F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in edited
            else F.col(c) for c in polls.columns]
    fixed = {"poll_id": F.col("poll_id"), "is_enabled": F.lit(True), "is_indexed": F.lit(False), "created_utc": F.col("_made")}
    made = last.filter(F.col("_made").isNotNull()).select(*[(fixed[c] if c in fixed else F.col(f"_new.{c}")).alias(c) for c in polls.columns])
    return polls.join(last, "poll_id", "left").select(*cols).unionByName(made)


def edit_results(outcomes: DataFrame) -> DataFrame:
    """One row per edit as users see it: rejected ones carry only edit_id and reject_reason."""
    ok = F.col("reject_reason").isNull()
    return outcomes.select("edit_id", *[(F.col(c) if c == "reject_reason" else F.when(ok, F.col("submitted_utc" if c == "last_updated_utc" else c))).alias(c)
                                        for c in EDIT_RESULT_COLUMNS[1:]])


def hooked(edits: DataFrame, hooks: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """The submitted edits after ``hooks``, transforms that run before validation, for example to rewrite names."""
    for hook in hooks:
        edits = hook(edits)
    return edits
