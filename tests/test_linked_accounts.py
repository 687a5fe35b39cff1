"""Accounts connected through devices against a plain search, and activations imported from JSON."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from linefold.plans import activations, withdrawals
from tests.conftest import duck_for, rows_of, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_linked_accounts_equal_a_plain_search(spark, scale):
    con = duck_for(scale_dir(scale))
    neighbours = defaultdict(set)
    for user, device in con.sql("SELECT DISTINCT user_id, device_id FROM activations WHERE user_id IS NOT NULL AND device_id IS NOT NULL").fetchall():
        neighbours[("account", user)].add(("device", device))
        neighbours[("device", device)].add(("account", user))
    accounts = {a for (a,) in con.sql("SELECT user_id FROM activations UNION SELECT account_id FROM withdraw_records").fetchall() if a is not None}
    paid = dict(con.sql(f"SELECT account_id, sum(amount) FROM ({withdrawals.LATEST_STATE_SQL}) WHERE status = 'SUCCESS' GROUP BY account_id").fetchall())
    expected, left = Counter(), set(accounts)
    while left:
        group, todo = set(), [("account", min(left))]
        while todo:
            node = todo.pop()
            if node not in group:
                group.add(node)
                todo += neighbours[node]
        members = {n for kind, n in group if kind == "account"}
        total = sum((paid.get(a) or Decimal(0) for a in members), Decimal(0))
        expected.update((a, min(members), len(members), total) for a in members)
        left -= members
    got = Counter((r.account_id, r.group_id, r.group_accounts, r.group_paid) for r in withdrawals.linked_accounts_job(spark, scale_dir(scale)).collect())
    assert got == expected
    assert max(size for _, _, size, _ in expected) > 2


def test_activation_files_keep_types_and_refuse_broken_lines(spark, tmp_path):
    (tmp_path / "in/deep").mkdir(parents=True)
    (tmp_path / "in/a.json").write_text('{"activation_id": 9007199254740993, "props": {}, "channel": " "}\n{"activated_at": "2026-10-01 00:00:00.000001"}\n')
    (tmp_path / "in/deep/b.json").write_text('{"props": {"locale": ""}, "device_id": "x"}\n')
    got = activations.import_activation_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert ",".join(f"{c} {t}" for c, t in got.dtypes).replace(" ", "") == activations.ACTIVATION_SCHEMA.replace(" ", "")
    rows = rows_of(got.selectExpr("activation_id", "device_id", "channel", "cast(activated_at AS string)", "props IS NULL", "props.locale"))
    assert rows == {(9007199254740993, None, " ", None, False, None): 1, (None, None, None, "2026-10-01 00:00:00.000001", True, None): 1, (None, "x", None, None, False, ""): 1}
    (tmp_path / "in/c.json").write_text("not json\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        activations.import_activation_files(spark, str(tmp_path / "in"), str(tmp_path / "other"))
