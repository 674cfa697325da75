"""Builds small catalogues row by row for rule and pipeline tests.

All names, labels, barcodes and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shelfcheck import schemas
from shelfcheck.sources.catalog import Catalog, IgnoreSources

T0 = dt.datetime(2020, 1, 1)


def marc(leader: str = "am", online: bool = False, pretty: bool = False) -> str:
    sep = "\n  " if pretty else ""
    form = "o" if online else " "
    link = '<datafield tag="856" ind1="4" ind2="0"><subfield code="u">https://example.org/x</subfield></datafield>'
    return (
        f"<record>{sep}<leader>00000n{leader} a2200000 a 4500</leader>{sep}"
        f'<controlfield tag="008">{"200101s2020".ljust(23)}{form}           eng d</controlfield>{sep}'
        f"{link if online else ''}</record>"
    )


class CatalogBuilder:
    def __init__(self):
        self.org = [
            (1, None, "Consortium", "CONS"),
            (10, 1, "System Ten", "TEN"),
            (11, 1, "System Eleven", "ELEVEN"),
            (100, 10, "Branch", "TEN-BR"),
            (1000, 100, "Sub Branch", "TEN-SUB"),
            (999, 12345, "Orphan", "ORPH"),
        ]
        self.locations = {}
        self.users = [
            (1, "admin", "admin@example.org", 1, T0),
            (2, "cat", "cat@example.org", 10, T0),
            (3, "desk", None, 10, T0),
        ]
        self.records = []
        self.attrs = []
        self.call_numbers = []
        self.copies = []
        self.ignores = []
        self.files = []
        self._next_id = 1

    def _id(self) -> int:
        self._next_id += 1
        return self._next_id

    def location(self, name: str) -> int:
        if name not in self.locations:
            self.locations[name] = len(self.locations) + 1
        return self.locations[name]

    def copy(
        self,
        *,
        label="FIC",
        location="Stacks",
        modifier="Book",
        formats=("book",),
        leader="am",
        online=False,
        bib_id=None,
        bib_deleted=False,
        bib_editor=2,
        bib_creator=2,
        copy_deleted=False,
        cn_deleted=False,
        circ_lib=100,
        creator=2,
        editor=2,
        edit_date=T0,
        location_id=None,
    ) -> int:
        bib = bib_id if bib_id is not None else self._id()
        if not any(r[0] == bib for r in self.records):
            self.records.append((bib, bib_deleted, bib_creator, bib_editor, T0, T0, marc(leader, online)))
            for value in formats or ():
                self.attrs.append((bib, "icon_format", value))
        cn = self._id()
        self.call_numbers.append((cn, bib, circ_lib, label, cn_deleted, T0))
        copy_id = self._id()
        loc = location_id if location_id is not None else self.location(location)
        self.copies.append(
            (copy_id, f"B{copy_id}", cn, circ_lib, loc, modifier, 0, copy_deleted, creator, editor, T0, edit_date)
        )
        return copy_id

    def ignore(self, report: str, system: int | None, copy: int | None, at=T0):
        self.ignores.append((report, system, copy, at))

    def catalog(self, spark) -> Catalog:
        return Catalog(
            item_copy=spark.createDataFrame(self.copies, schemas.ITEM_COPY),
            call_number=spark.createDataFrame(self.call_numbers, schemas.CALL_NUMBER),
            record_entry=spark.createDataFrame(self.records, schemas.RECORD_ENTRY),
            record_attr_flat=spark.createDataFrame(self.attrs, schemas.RECORD_ATTR_FLAT),
            copy_location=spark.createDataFrame(
                [(i, 100, name, True, False) for name, i in self.locations.items()], schemas.COPY_LOCATION
            ),
            usr=spark.createDataFrame(self.users, schemas.USR),
            org_unit=spark.createDataFrame(self.org, schemas.ORG_UNIT),
        )

    def ignore_sources(self, spark) -> IgnoreSources:
        return IgnoreSources(
            ignore_list=spark.createDataFrame(self.ignores, schemas.IGNORE_LIST),
            ignore_files=spark.createDataFrame(self.files, schemas.IGNORE_FILES),
        )
