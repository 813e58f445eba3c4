"""Repair of a stored CMS state against a plain model, on made-up rows and on the test tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from presswork.operators.repair import repair_state
from presswork.sources.tables import SCHEMAS, Tables

STATE = {"archives": "cms_archives", "bodies": "cms_bodies", "tag_postings": "tag_postings", "tags": "cms_tags"}


def plain_repair(state):
    """Report and tag lists by going through the archives one by one."""
    groups, bodies = defaultdict(list), {b.id: b for b in state["bodies"] if b.content}
    for a in sorted(state["archives"], key=lambda a: a.id):
        groups[a.channel_id, a.title, a.tags, a.createtime].append(a)
    names = {t.tag_id: t.name for t in state["tags"]}
    stored = {(p.archive_id, p.pos, names.get(p.tag_id)): (p.write_seq, p.pos) for p in state["tag_postings"]}
    report, kept, added = {}, defaultdict(list), []
    for rows in groups.values():
        first, levels = rows[0], {a.power for a in rows}
        body = next((a.id for a in rows if a.id in bodies), None)
        pieces = first.tags.split(",") if body is not None else []
        report[first.id] = ([a.id for a in rows[1:]], levels.pop() if len(levels) == 1 else "all", body, len(pieces))
        for pos, name in enumerate(pieces):
            at = stored.get((first.id, pos, name))
            if at:
                kept[name].append((at, first.id))
            else:
                added.append((first.id, pos, name))
    lists = {name: [a for _, a in sorted(rows)] for name, rows in kept.items()}
    for archive, _, name in sorted(added):
        lists.setdefault(name, []).append(archive)
    return report, lists


def collected(tables):
    return {name: tables[name].collect() for name in STATE}


def tag_lists(state):
    names, out = {t.tag_id: t.name for t in state["tags"]}, defaultdict(list)
    for p in sorted(state["tag_postings"], key=lambda p: (p.write_seq, p.pos)):
        out[names[p.tag_id]].append(p.archive_id)
    return dict(out)


def made_up_state(spark):
    def archive(number, title, tags, power="all", createtime=1):
        row = dict.fromkeys(SCHEMAS["cms_archives"].fieldNames(), "") | dict.fromkeys(["channel_id", "model_id", "weigh", "views", "comments", "likes", "dislikes"], number)
        return row | {"id": number, "channel_id": 1, "title": title, "tags": tags, "power": power, "createtime": createtime, "publishtime": 0}

    archives = [archive(number, "t", "a,a", "student") for number in (5, 3, 9)]
    archives += [archive(4, "u", "new, a", "teacher", None), archive(7, "u", "new, a", "all", None)]
    archives += [archive(8, "T", "a"), archive(2, "v", "a,")]
    bodies = [(3, "", "x", 0), (5, "five", "x", 0), (9, "nine", "x", 0), (4, "four", "y", 2), (8, None, "z", 0), (77, "orphan", "z", 0), (2, "two", "", 0)]
    postings = [(1, 3, 6, 1), (1, 5, 2, 0), (2, 4, 9, 1), (2, 2, 1, 0), (1, 77, 3, 0), (3, 2, 1, 1)]
    rows = {"archives": archives, "bodies": bodies, "tag_postings": postings, "tags": [(1, "a"), (2, " a"), (3, ""), (6, "a")]}
    return {name: spark.createDataFrame([tuple(r.values()) if isinstance(r, dict) else r for r in rows[name]], SCHEMAS[table]) for name, table in STATE.items()}


@pytest.mark.parametrize("folder", ["made up", "small_dir", "odd_dir"])
def test_repair_equals_a_plain_model_and_a_second_one_changes_nothing(spark, request, folder):
    if folder == "made up":
        state = made_up_state(spark)
    else:
        t = Tables(spark, request.getfixturevalue(folder))
        state = {name: getattr(t, table) for name, table in STATE.items()}
    report, lists = plain_repair(collected(state))
    repaired, got = repair_state(state)
    assert {r.id: (r.merged_ids, r.power, r.body_id, r.n_postings) for r in got.collect()} == report
    after = collected(repaired)
    assert tag_lists(after) == lists
    contents = {b.id: b.content for b in state["bodies"].collect()}
    assert {b.id: b.content for b in after["bodies"]} == {i: contents[row[2]] for i, row in report.items() if row[2] is not None}
    for name in ("archives", "bodies", "tag_postings"):
        assert repaired[f"removed_{name}"].columns == state[name].columns
    assert repaired["removed_archives"].count() == state["archives"].count() - len(report)
    again = collected(repair_state(repaired)[0])
    assert {name: sorted(rows, key=str) for name, rows in again.items()} == {name: sorted(rows, key=str) for name, rows in after.items()}
