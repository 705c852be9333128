"""Reports over user SQL and the field catalogue."""

from __future__ import annotations

import os

from panier.plans.warehouse import schema_catalog
from panier.sources.raw import RawTables, read_raw


def test_field_catalogue_tells_which_fields_are_always_filled(spark, small_dir):
    fields = {(r.model, r.field): r for r in schema_catalog(RawTables(spark, small_dir), ("write_", "name")).collect()}
    orders = read_raw(spark, small_dir, "till_orders")
    partner, total = fields["till_orders", "partner_id"], fields["till_orders", "amount_total"]
    assert (partner.ttype, partner.relation, partner.required) == ("many2one", "members", False)
    assert partner.filled == orders.where("partner_id is not null").count() and total.required
    assert fields["till_orders", "lines"].ttype == "many2many" and ("members", "name") not in fields
    assert {a.name for a in total.attributes} == {"required", "filled"}
