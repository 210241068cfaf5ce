"""Reference implementations that replay change logs sequentially against in-memory stores."""

from tests.support.parsing import is_document_id
from tests.support.tables import read_parquet_rows
from yearwise.schema import (
    IDENTITY_HEADERS,
    INDICATORS,
    MEASURES,
    MEASURE_PARENTS,
    PATCHABLE_MEASURES,
    RATES,
)


def ordered_changes(log, op=None):
    changes_by_seq = {row["seq"]: row for row in log if op in (None, row["op"])}
    for _, change in sorted(changes_by_seq.items()):
        change["imf_based_exchange_rate"] = change["imf_exchange_rate"]
        if change["population"] is not None:
            change["population"] = int(change["population"])
        if change["currency"] is None:
            change["currency"] = "US Dollar"
        yield change


def _get_patch_values(change, columns):
    return {
        name: change[name]
        for name in columns
        if name in PATCHABLE_MEASURES and change[name] is not None
    }


def _apply_patch(row, patch):
    changed = any(row[name] != value for name, value in patch.items())
    row.update(patch)
    return changed


class RecordReplay:
    def __init__(self, data_dir, op=None, log=None):
        self.countries = {
            row["country_id"]: row for row in read_parquet_rows(data_dir, "countries")
        }
        self.stored_countries = set(self.countries)
        self.rates, self.records = (
            {
                (row["country_id"], row["year"]): row
                for row in read_parquet_rows(data_dir, name)
            }
            for name in ("exchange_rates", "economic_indicators")
        )
        self.live = {row["id"]: key for key, row in self.records.items()}
        self.resolved = []
        self.outcomes = [
            {
                "seq": change["seq"],
                "op": change["op"],
                "outcome": getattr(self, change["op"])(change),
            }
            for change in ordered_changes(
                log or read_parquet_rows(data_dir, "record_changes"), op
            )
        ]

    def create(self, change):
        name = change["country_name"]
        if name is None or change["year"] is None:
            return "invalid"
        matching_ids = [
            key
            for key, row in self.countries.items()
            if row["country_name"].lower() == name.lower()
        ]
        if not matching_ids and (len(name) > 100 or len(change["currency"]) > 50):
            return "invalid"
        country_id = (
            min(matching_ids) if matching_ids else max(self.countries, default=0) + 1
        )
        country = {
            "country_id": country_id,
            "country_name": name,
            "currency": change["currency"],
        }
        country = self.countries.setdefault(country_id, country)
        self.resolved.append(
            country | {"seq": change["seq"], "added": not matching_ids}
        )
        key = country_id, change["year"]
        if key in self.records:
            return "duplicate"
        self.records[key] = {"id": None, "seq": change["seq"]} | {
            name: change[name] for name in INDICATORS
        }
        if _get_patch_values(change, RATES):
            self.rates.setdefault(key, {"id": None}).update(
                {name: change[name] for name in RATES}
            )
        return "created"

    def update(self, change):
        if change["record_id"] is None or not _get_patch_values(
            change, PATCHABLE_MEASURES
        ):
            return "invalid"
        key = self.live.get(change["record_id"])
        if key is None:
            return "not_found"
        changed = _apply_patch(self.records[key], _get_patch_values(change, INDICATORS))
        if key in self.rates:
            changed |= _apply_patch(self.rates[key], _get_patch_values(change, RATES))
        return "updated" if changed else "unchanged"

    def delete(self, change):
        if change["record_id"] is None:
            return "invalid"
        key = self.live.pop(change["record_id"], None)
        if key is None:
            return "not_found"
        del self.records[key]
        self.rates.pop(key, None)
        return "deleted"

    def final_records(self):
        return [
            self.countries[key[0]]
            | {"year": key[1], "stored_id": record["id"]}
            | {name: self.rates.get(key, {}).get(name) for name in RATES}
            | {name: record[name] for name in INDICATORS}
            for key, record in self.records.items()
        ]


class DocumentReplay:
    def __init__(self, data_dir, op=None, log=None):
        self.stored = {
            row["_id"]: {"origin": row["_id"]}
            | {name: row[name] for name in IDENTITY_HEADERS}
            | {name: (row[MEASURE_PARENTS[name]] or {}).get(name) for name in MEASURES}
            for row in read_parquet_rows(data_dir, "economic_records")
        }
        self.created = []
        self.outcomes = [
            {"seq": change["seq"], "op": change["op"], "outcome": self.apply(change)}
            for change in ordered_changes(
                log or read_parquet_rows(data_dir, "document_changes"), op
            )
        ]

    def apply(self, change):
        if change["op"] == "create":
            if change["country_name"] is None or change["year"] is None:
                return "invalid"
            fields = {name: change.get(name) for name in (*IDENTITY_HEADERS, *MEASURES)}
            self.created.append({"origin": str(change["seq"])} | fields)
            return "created"
        patch = _get_patch_values(change, PATCHABLE_MEASURES)
        if not is_document_id(change["document_id"]) or (
            change["op"] == "update" and not patch
        ):
            return "invalid"
        document_id = change["document_id"].lower()
        if document_id not in self.stored:
            return "not_found"
        if change["op"] == "delete":
            del self.stored[document_id]
            return "deleted"
        return (
            "updated" if _apply_patch(self.stored[document_id], patch) else "unchanged"
        )

    def final_documents(self):
        return [*self.stored.values(), *self.created]
