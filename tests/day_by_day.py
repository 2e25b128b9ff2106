"""Pure-Python reference implementations of the loads, applied one batch at a time."""

from nightledger.functions.times import MAX_TIMESTAMP, MIN_TIMESTAMP
from tests.support import SECOND


def upsert_transactions(fact_rows, staged, watermark):
    """Upsert staged transactions into the fact rows in file-date order.

    ``staged`` rows are (file_name, line_no, file_date, trans_id, *attributes).
    """
    rows = {row[0]: row for row in fact_rows}
    for day in sorted({row[2] for row in staged if row[2] > watermark}):
        batch = {
            row[3]: row[3:]
            for row in sorted(staged, key=lambda r: r[:2])
            if row[2] == day
        }
        for key, values in batch.items():
            rows[key] = (
                (*values, rows[key][-2], day) if key in rows else (*values, day, None)
            )
    return list(rows.values())


def touch_blacklist(blacklist, staged):
    """Insert new passports and advance the update timestamp of existing ones.

    ``staged`` rows are (file_name, row_no, file_date, passport_num, entry_dt).
    """
    rows = [list(row) for row in blacklist]
    for day, passport, entry_dt in sorted(row[2:] for row in staged):
        if all(row[0] != passport for row in rows):
            rows.append([passport, entry_dt, day, None])
        for row in rows:
            if row[0] == passport and day > row[2] and (row[3] is None or day > row[3]):
                row[3] = day
    return rows


def apply_changes(history, source, watermark):
    """Apply source changes after the watermark to an SCD2 history.

    ``source`` rows are (key, *attributes, create_dt, update_dt).
    """
    versions = _History(history)
    changes = {}
    for key, *attributes, create_dt, update_dt in sorted(source, key=_nulls_first_key):
        if watermark == MIN_TIMESTAMP or (update_dt or create_dt) > watermark:
            changes[update_dt or create_dt, key] = attributes
    for (change_time, key), attributes in sorted(changes.items()):
        if versions.accepts(
            key, change_time
        ) and attributes not in versions.live_attributes(key):
            versions.add(key, attributes, change_time, "N")
    return versions.rows


def apply_snapshots(history, snapshots, watermark):
    """Apply full snapshots to an SCD2 history, soft-deleting keys missing from a snapshot.

    ``snapshots`` rows are (file_date, key, *attributes).
    """
    versions = _History(history)
    for day in sorted({row[0] for row in snapshots if row[0] > watermark}):
        snapshot = {
            key: attributes for date, key, *attributes in snapshots if date == day
        }
        for key in {*snapshot, *(row[0] for row in versions.rows)}:
            current_attributes = versions.live_attributes(key)
            if not versions.accepts(key, day):
                continue
            if key in snapshot and snapshot[key] not in current_attributes:
                versions.add(key, snapshot[key], day, "N")
            elif key not in snapshot and current_attributes:
                versions.add(key, current_attributes[-1], day, "Y")
    return versions.rows


class _History:
    def __init__(self, rows):
        self.rows = [list(row) for row in rows]

    def accepts(self, key, change_time):
        return all(row[-3] < change_time for row in self.rows if row[0] == key)

    def live_attributes(self, key):
        current_rows = [
            row
            for row in self.rows
            if row[0] == key and row[-2:] == [MAX_TIMESTAMP, "N"]
        ]
        current_rows.sort(key=lambda row: (row[-3], _nulls_first_key(row)))
        return [row[1:-3] for row in current_rows]

    def add(self, key, attributes, change_time, deleted_flag):
        for row in self.rows:
            if row[0] == key and row[-2] == MAX_TIMESTAMP:
                row[-2] = change_time - SECOND
        self.rows.append([key, *attributes, change_time, MAX_TIMESTAMP, deleted_flag])


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]
