"""Test loyalty jobs with no SQL equivalent against Python reference implementations or their invariants."""

import json
import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter, defaultdict

from sqlferry.loyalty import audits, loads, reads, related, shaping, transfers
from sqlferry.loyalty.tables import (
    ACCOUNTS,
    BATCHES,
    LEDGER,
    MESSAGES,
    REDEMPTIONS,
    REPLICA,
)
from tests import brute_force as slow
from tests.comparing import assert_same_rows, plain, table_rows


def distinct_messages(tables):
    return {
        message["message_id"]: message for message in table_rows(tables, MESSAGES)
    }.values()


def test_coerce_text_columns(spark, tables):
    converters = {
        "redemption_id": slow.integer,
        "user_id": slow.integer,
        "points": slow.integer,
        "rate": slow.double,
        "amount": slow.numeric,
        "redeemed_epoch": slow.epoch,
        "valid_until": slow.day,
        "shop_datetime": slow.day_and_time,
        "outlet": lambda values: (
            (slow.integer(values[0]), values[1]) if len(values or ()) >= 2 else None
        ),
    }
    expected = []
    for row in table_rows(tables, REDEMPTIONS):
        coerced = {name: convert(row[name]) for name, convert in converters.items()}
        cells = [(row[name], coerced[name]) for name in coerced]
        cells += [(row["outlet"][0], coerced["outlet"][0])] if coerced["outlet"] else []
        bad_cells = sum(text is not None and value is None for text, value in cells)
        del row["file_name"]
        expected.append(
            row
            | coerced
            | {
                "approved": row["approved"] in ("true", "True", "1"),
                "bad_cells": bad_cells,
            }
        )
    assert_same_rows(shaping.coerce_text_columns(spark, tables), expected)


def test_format_epoch_columns(spark, tables):
    expected = []
    for row in table_rows(tables, REDEMPTIONS):
        timestamp = slow.epoch(row["redeemed_epoch"])
        formatted = timestamp and timestamp.isoformat(" ", "microseconds") + " UTC"
        expected.append((row["line_id"], row["redeemed_epoch"], formatted))
    assert_same_rows(shaping.format_epoch_columns(spark, tables), expected)


def test_detect_text_column_types(spark, tables):
    parsers = {
        "INTEGER": slow.integer,
        "FLOAT": slow.number,
        "BOOLEAN": dict.fromkeys(
            ["true", "True", "1", "false", "False", "0"], True
        ).get,
        "DATE": slow.day,
        "TIME": slow.time_of_day,
        "DATETIME": slow.day_and_time,
    }
    rows = table_rows(tables, REDEMPTIONS)
    detected = audits.detect_text_column_types(spark, tables).collect()
    assert len(detected) == 14
    for name, *actual in detected:
        values = [
            text
            for row in rows
            if (text := (row[name] or "").strip(" ")) not in ("", "None")
        ]
        failures = {
            dtype: sum(parse(text) is None for text in values)
            for dtype, parse in parsers.items()
        }
        candidates = [
            (dtype, count)
            for dtype, count in failures.items()
            if values and 10 * count <= len(values)
        ]
        assert actual == [len(values), *(candidates or [("STRING", 0)])[0]], name


def test_encode_json_rows(spark, tables):
    encoded = {
        row.user_id: row for row in shaping.encode_json_rows(spark, tables).collect()
    }
    accounts = table_rows(tables, ACCOUNTS)
    assert len(encoded) == len(accounts)
    for account in accounts:
        row, profile = encoded[account["user_id"]], account["profile"] or {}
        if not all(
            math.isfinite(number or 0)
            for number in (account["credit_limit"], profile.get("score"))
        ):
            assert row[1:] == (False, None, None, None)
            continue
        account["joined_at"] = account["joined_at"].isoformat("T", "microseconds")
        expected = json.loads(json.dumps(account, default=str))
        assert row.encodable and "\n" not in row.json_text
        assert list(slow.parse_strict_json(row.json_text).items()) == list(
            expected.items()
        )
        assert row.balance_text == (expected["profile"] or {}).get("balance")
        assert row.joined_text == expected["joined_at"]


def test_decode_json_rows(spark, tables):
    expected = []
    for message in table_rows(tables, MESSAGES):
        payload = slow.parse_strict_json(message["payload"])
        status = (
            "malformed"
            if payload is slow.MALFORMED
            else "ok" if isinstance(payload, dict) else "not_object"
        )
        amount, tags = slow.get_typed_member(
            payload, "amount", "string"
        ) or "", slow.get_typed_member(payload, "tags", "array")
        event_time = slow.get_typed_member(payload, "event_time", "number")
        expected.append(
            (
                message["message_id"],
                status,
                slow.get_typed_member(payload, "user_id", "integer"),
                slow.get_typed_member(payload, "points", "integer"),
                (
                    slow.numeric(amount)
                    if re.fullmatch(r"-?[0-9]{1,14}(\.[0-9]{1,4})?", amount)
                    else None
                ),
                slow.get_typed_member(payload, "settled", "boolean"),
                event_time and float(event_time),
                slow.get_typed_member(payload, "note", "string"),
                slow.get_typed_member(
                    slow.get_typed_member(payload, "device", "object"), "kind", "string"
                ),
                (
                    tags
                    if all(slow.kind(tag) in ("string", "null") for tag in tags or ())
                    else None
                ),
            )
        )
    assert_same_rows(shaping.decode_json_rows(spark, tables), expected)


def test_decode_json_without_schema(spark, tables):
    expected = []
    for message in distinct_messages(tables):
        payload = slow.parse_strict_json(message["payload"])
        for path, leaf in () if payload is slow.MALFORMED else slow.leaves(payload):
            kind = slow.kind(leaf)
            text = {"string": leaf, "boolean": str(leaf).lower()}.get(kind)
            expected.append(
                (
                    message["message_id"],
                    path,
                    kind,
                    text,
                    float(leaf) if kind == "number" else None,
                )
            )
    assert_same_rows(shaping.decode_json_without_schema(spark, tables), expected)


def test_load_json_messages_to_warehouse(spark, tables):
    payloads = (
        slow.parse_strict_json(message["payload"])
        for message in table_rows(tables, MESSAGES)
    )
    objects = [payload for payload in payloads if isinstance(payload, dict)]
    type_names = {
        "boolean": "BOOLEAN",
        "number": "FLOAT",
        "object": "RECORD",
        "array": "REPEATED",
    }
    expected = []
    for key in set().union(*objects):
        values = [obj[key] for obj in objects if obj.get(key) is not None]
        type_name = type_names.get(" ".join(set(map(slow.kind, values))), "STRING")
        type_name = (
            "INTEGER" if values and all(map(slow.is_integer, values)) else type_name
        )
        expected.append((key, type_name, len(values), len(objects)))
    assert_same_rows(loads.load_json_messages_to_warehouse(spark, tables), expected)


def test_json_schema_drift(spark, tables):
    publish_times = defaultdict(list)
    totals = Counter()
    for message in distinct_messages(tables):
        payload = slow.parse_strict_json(message["payload"])
        if isinstance(payload, dict):
            totals[message["topic"]] += 1
            for key, value in payload.items():
                publish_times[message["topic"], key, slow.kind(value)].append(
                    message["published_at"]
                )
    expected = [
        (*group, len(times), totals[group[0]], min(times), max(times))
        for group, times in publish_times.items()
    ]
    assert_same_rows(audits.json_schema_drift(spark, tables), expected)


def test_read_key_ranges(spark, tables):
    rows = reads.read_key_ranges(spark, tables).collect()
    entries = table_rows(tables, LEDGER)
    columns = ("entry_id", "user_id", "points", "created_at")
    assert_same_rows(
        [row[:4] for row in rows],
        [[entry[name] for name in columns] for entry in entries],
    )
    splits = {row.split_no for row in rows}
    assert splits <= set(range(math.ceil(len(rows) / 1000)))
    assert len(splits) > 1 or len(rows) <= 1000
    user_splits = {(row.user_id, row.split_no) for row in rows}
    assert len(user_splits) == len({row.user_id for row in rows})
    splits_in_key_order = [
        split
        for _, split in sorted(pair for pair in user_splits if pair[0] is not None)
    ]
    assert splits_in_key_order == sorted(splits_in_key_order)


def test_write_idempotent_by_content(spark, tables):
    loaded_df = loads.write_idempotent_by_content(spark, tables)
    expected = {
        tuple(row[name] for name in loaded_df.columns[1:])
        for row in table_rows(tables, REDEMPTIONS)
    }
    assert_same_rows(loaded_df.drop("row_id"), expected)
    assert loaded_df.select("row_id").dropna().distinct().count() == len(expected)


def test_write_with_row_ids(spark, tables):
    loaded_df = loads.write_with_row_ids(spark, tables)
    occurrences = Counter()
    expected = []
    for row in table_rows(tables, REPLICA):
        key = row["entry_id"], row["loaded_at"]
        occurrences[key] += 1
        expected.append((*key, occurrences[key], row["user_id"], row["points"]))
    assert_same_rows(loaded_df.drop("row_id"), expected)
    assert loaded_df.select("row_id").dropna().distinct().count() == len(expected)


def test_reconcile_range_checksums(spark, tables):
    table_ranges = {LEDGER: defaultdict(Counter), REPLICA: defaultdict(Counter)}
    for name, ranges in table_ranges.items():
        for row in table_rows(tables, name):
            ranges[row["entry_id"] // 1000 * 1000][plain(row)[:14]] += 1
    report = audits.reconcile_range_checksums(spark, tables).collect()
    assert sorted(row.range_start for row in report) == sorted(
        table_ranges[LEDGER].keys() | table_ranges[REPLICA].keys()
    )
    for row in report:
        source = table_ranges[LEDGER][row.range_start]
        replica = table_ranges[REPLICA][row.range_start]
        assert (row.source_rows, row.replica_rows) == (source.total(), replica.total())
        assert (row.source_checksum is None, row.replica_checksum is None) == (
            not source,
            not replica,
        )
        assert (
            row.matches
            == (source == replica)
            == (row.source_checksum == row.replica_checksum)
        )


def test_approx_split_bounds(spark, tables):
    keys = sorted(entry["entry_id"] for entry in table_rows(tables, LEDGER))
    bounds = sorted(audits.approx_split_bounds(spark, tables).collect())
    assert [split_no for split_no, _ in bounds] == list(range(1, 32) if keys else ())
    for split_no, bound in bounds:
        assert bound in keys
        assert (
            abs(bisect_right(keys, bound) - split_no * len(keys) / 32)
            <= len(keys) / 1000 + 1
        )


def test_approx_distinct_counts(spark, tables):
    rows_by_table = {name: table_rows(tables, name) for name in (LEDGER, REPLICA)}
    estimates = audits.approx_distinct_counts(spark, tables).collect()
    assert len(estimates) == 12
    for table, column, non_null_count, estimate in estimates:
        values = [
            row[column] for row in rows_by_table[table] if row[column] is not None
        ]
        assert non_null_count == len(values)
        assert abs(estimate - len(set(values))) <= 0.05 * len(set(values))


def test_approx_hot_keys(spark, tables):
    entries = table_rows(tables, LEDGER)
    columns = ("user_id", "merchant_id", "receipt_no")
    counts = Counter(
        (name, str(entry[name]))
        for entry in entries
        for name in columns
        if entry[name] is not None
    )
    estimates = {
        (name, value): estimate
        for name, value, estimate in audits.approx_hot_keys(spark, tables).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * len(entries)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= 0.005 * len(entries) >= abs(estimate - counts[key])


def test_sample_accounts_with_entries(spark, tables):
    users = sorted(account["user_id"] for account in table_rows(tables, ACCOUNTS))
    sample = related.sample_accounts_with_entries(spark, tables).collect()
    sampled_users = {row.user_id for row in sample}
    for subset in (users, users[: len(users) // 2], users[len(users) // 2 :]):
        assert (
            abs(len(sampled_users & set(subset)) - len(subset) / 10)
            <= 1.5 * math.sqrt(len(subset)) + 1
        )
    points = defaultdict(list)
    for entry in table_rows(tables, LEDGER):
        points[entry["user_id"]].append(entry["points"] or 0)
    assert_same_rows(
        sample,
        [
            (user, len(points[user]), sum(points[user]))
            for user in sampled_users & set(users)
        ],
    )


def test_match_renamed_columns(spark, usual_tables, awkward_tables, empty_tables):
    renames_df = audits.match_renamed_columns(spark, usual_tables).select(
        "shard", "old_column", "new_column"
    )
    assert_same_rows(
        renames_df, [("shard_b", "tier", "grade"), ("shard_f", "tier", "grade")]
    )
    assert all(
        0.5 <= row.similarity <= 1
        for row in audits.match_renamed_columns(spark, awkward_tables).collect()
    )
    assert audits.match_renamed_columns(spark, empty_tables).isEmpty()


def test_consolidate_shards_across_renames(spark, tables):
    renames = {
        (shard, new): old
        for shard, old, new, *_ in audits.match_renamed_columns(spark, tables).collect()
    }
    versions = defaultdict(list)
    for batch in sorted(
        table_rows(tables, BATCHES),
        key=lambda batch: (batch["fetched_at"], batch["batch_id"]),
    ):
        cursor_names = [column and column["name"] for column in batch["cursor_columns"]]
        old_names = [renames.get((batch["shard"], name), name) for name in cursor_names]
        columns = [
            name if old in cursor_names else old
            for name, old in zip(cursor_names, old_names)
        ]
        for record in batch["records"]:
            values = (
                dict(zip(columns, record))
                if record is not None and len(record) >= len(columns)
                else {}
            )
            version = (
                values.get("tier"),
                values.get("balance"),
                batch["shard"],
                batch["fetched_at"],
            )
            versions[values.get("user_id")].append(version)
    versions.pop(None, None)
    expected = [
        (user, *rows[-1], len(rows), len({version[2] for version in rows}))
        for user, rows in versions.items()
    ]
    assert_same_rows(loads.consolidate_shards_across_renames(spark, tables), expected)


def test_normalize_receipts_in_transit(spark, tables):
    receipts = [
        (entry["entry_id"], entry["receipt_no"]) for entry in table_rows(tables, LEDGER)
    ]
    expected = [
        (key, text, text and unicodedata.normalize("NFKC", text).strip().upper())
        for key, text in receipts
    ]
    assert_same_rows(transfers.normalize_receipts_in_transit(spark, tables), expected)


def test_copy_across_dialects_copies_data_supported_by_all_dialects(
    spark, small_tables
):
    report = transfers.copy_across_dialects(spark, small_tables).collect()
    assert len(report) == 3 * 14
    assert {(row.refusal, row.copied_rows) for row in report} == {
        (None, len(table_rows(small_tables, LEDGER)))
    }


def test_copy_across_dialects_rejects_lossy_mappings(spark, awkward_tables):
    report = transfers.copy_across_dialects(spark, awkward_tables).collect()
    rejected = {(row.dialect, row.column_name) for row in report if row.refusal}
    nul_char_columns = {
        ("postgresql", name) for name in ("entry_type", "receipt_no", "note")
    }
    assert rejected == {
        ("mysql", "rate"),
        ("mysql", "expires_on"),
        ("sqlserver", "rate"),
        *nul_char_columns,
    }
    assert {row.copied_rows for row in report} == {0}
