"""Queries against plain SQL over the same tables."""

from __future__ import annotations

import pytest

from comparing import duck, same_rows
from tessera.operators import reference_sql
from tessera.plans import billing, ledger, marketplace, reports, surveys

QUERIES = {
    "changed_keys": surveys.changed_keys,
    "changed_responses": surveys.changed_responses,
    "changed_emails": surveys.changed_emails,
    "incremental_sync": surveys.incremental_sync,
    "nps_by_branch": surveys.nps_by_branch,
    "report_gmv": reports.report_gmv,
    "report_handling": reports.report_handling,
    "report_storage": reports.report_storage,
    "rule_book": billing.rule_book,
    "applicable_rules": billing.applicable_rules,
    "charge_handling_signed": billing.charge_handling_signed,
    "charge_revenue_share_untaxed": billing.charge_revenue_share_untaxed,
    "ledger_branches": ledger.ledger_branches,
    "erp_receipts": ledger.erp_receipts,
    "erp_issues": ledger.erp_issues,
    "run_log_success": surveys.run_log_success,
    "current_account_state": marketplace.current_account_state,
    "ingest_offset_pages": marketplace.ingest_offset_pages,
    "fetch_by_key": marketplace.fetch_by_key,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    got = QUERIES[name](spark, root).collect()
    want = duck(root, reference_sql(name))
    same_rows(got, want)
