"""Masked exports: nothing personal is left, and they behave as the originals."""

import pytest

from recordferry.plans import masking, normalized
from recordferry.functions import validation
from recordferry.sources.schemas import CLIENT_COLUMNS
from recordferry.sources.tables import read_clients, read_table

VERDICTS = ["src_ord", "with_enye", "mobile_ok", "mobile_alt_ok", "email_ok"]


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_masks_hide_values_and_keep_verdicts(spark, small_dir, workdir, data_set):
    source = small_dir.replace("sf0.001", data_set)
    masking.write_masked_export(spark, source, workdir, "a secret made up for the test")
    before = {r.src_ord: r for r in read_clients(spark, source).collect()}
    after = {r.src_ord: r for r in read_clients(spark, workdir).collect()}
    bills = [{r.src_ord: r for r in read_table(spark, d, "bill_print").collect()} for d in (source, workdir)]
    assert before.keys() == after.keys() and bills[0].keys() == bills[1].keys()
    for column in CLIENT_COLUMNS:
        pairs = {(before[k][column], after[k][column]) for k in before}
        if column not in masking.MASKED_COLUMNS:
            assert all(a == b for a, b in pairs)
            continue
        originals = {r[column] for r in before.values()}
        if column in ("AccountNumber", "AccountName"):
            pairs |= {(bills[0][k][column], bills[1][k][column]) for k in bills[0]}
            originals |= {r[column] for r in bills[0].values()}
        kept = {None, ""} | ({"0000000000"} if column == "AccountNumber" else set())
        assert all(a == b if a in kept else b and b not in originals for a, b in pairs)
        assert len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)
    assert all((r.Type, r.AmountDue) == (bills[1][k].Type, bills[1][k].AmountDue) for k, r in bills[0].items())

    def verdicts(folder):
        clients = read_clients(spark, folder)
        mobile = clients.select("src_ord", validation.is_valid_mobile("ContactNumber"))
        return sorted(map(tuple, normalized.import_log(clients).select(VERDICTS).collect())), sorted(map(tuple, mobile.collect()))

    assert verdicts(source) == verdicts(workdir)


def test_secret_is_not_in_the_plan(spark, small_dir, capsys):
    masking.masked_bills(read_table(spark, small_dir, "bill_print"), "made-up-secret").explain(True)
    assert "made-up-secret" not in capsys.readouterr().out
