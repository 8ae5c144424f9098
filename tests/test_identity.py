"""Identity resolution converges on long chains and matches a union-find."""

from __future__ import annotations

from eventweave.plans.identity import identity_resolution

SCHEMA = ("id string, event_type string, username string, user_email string, user_type string, "
          "organization_name string, plan_name string, received_at timestamp_ntz, source_file string")


def test_long_chain_forms_one_group(spark):
    # Made-up users: id k shares one address with id k-1 and another with id k+1.
    ids = [f"id{k:04d}" for k in range(300)]
    rows = []
    for k, uid in enumerate(ids):
        rows.append((uid, "User Created", uid, f"link{k}@x.example", "User", "Acme", None, None, "f"))
        rows.append((uid, "User Updated", uid, f" LINK{k + 1}@X.example ", "User", "Acme", None, None, "f"))
    rows.append(("lonely", "User Created", "l", None, "User", "Acme", None, None, "f"))
    rows.append(("blank", "User Created", "b", "", "User", "Acme", None, None, "f"))
    result = identity_resolution(spark.createDataFrame(rows, SCHEMA), max_rounds=20).collect()
    groups = {r.id: (r.group_id, r.group_size) for r in result}
    assert all(groups[uid] == ("id0000", 300) for uid in ids)
    assert groups["lonely"] == ("lonely", 1) and groups["blank"] == ("blank", 1)
