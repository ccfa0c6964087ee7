"""A plain Python model of the marts: it walks through the days one by one."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

CENT8 = Decimal("1e-8")
DAY = dt.timedelta(days=1)
LOCAL = ("810", "643")


class Bank:
    """Balances, turnover and Form 101 of a feed folder, by account and day."""

    def __init__(self, folder: str, opening: dt.date, end: dt.date, delivered=lambda posting: True, first_lines=()):
        """``delivered`` picks the postings; feeds named in ``first_lines`` count with each key's first line."""
        self.first_lines, self.opening, self.end = first_lines, opening, end
        self.accounts = defaultdict(list)
        for row in self.latest(folder, "account_feed", "data_actual_date", "account_rk"):
            self.accounts[row["account_rk"]].append(row)
        self.rates = {(r["currency_rk"], r["data_actual_date"]): r["reduced_cource"]
                      for r in self.latest(folder, "rate_feed", "data_actual_date", "currency_rk")}
        self.chart = self.latest(folder, "ledger_feed", "ledger_account", "start_date")
        self.turnover = defaultdict(lambda: [Decimal(0), Decimal(0)])
        self.postings = [p for p in pq.read_table(f"{folder}/posting_feed.parquet").to_pylist() if delivered(p)]
        for p in self.postings:
            for side, leg in enumerate(("debet", "credit")):
                self.turnover[p["oper_date"], p[f"{leg}_account_rk"]][side] += p[f"{leg}_amount"] or 0
        self.balances = {}
        for b in self.latest(folder, "balance_feed", "on_date", "account_rk"):
            if b["on_date"] == opening:
                amount = b["balance_out"]
                self.balances[opening, b["account_rk"]] = (amount, self.roubles(b["account_rk"], opening, amount))
        day = opening + DAY
        while day <= end:
            self.close(day)
            day += DAY

    def latest(self, folder: str, feed: str, *key: str) -> list[dict]:
        lines = sorted(pq.read_table(f"{folder}/{feed}.parquet").to_pylist(), key=lambda r: r["feed_seq"],
                       reverse=feed in self.first_lines)
        return list({tuple(r[k] for k in key): r for r in lines}.values())

    def version(self, account: int, day: dt.date) -> dict | None:
        return next((v for v in self.accounts[account] if v["data_actual_date"] <= day <= v["data_actual_end_date"]), None)

    def roubles(self, account: int, day: dt.date, amount: Decimal | None) -> Decimal | None:
        version = self.version(account, day)
        rate = self.rates.get((version["currency_rk"], day)) if version else None
        return amount if amount is None or rate is None else (amount * rate).quantize(CENT8, ROUND_HALF_UP)

    def close(self, day: dt.date) -> None:
        for account in list(self.accounts):
            version = self.version(account, day)
            if version:
                sign = {"А": 1, "П": -1}.get(version["char_type"], 0)
                before = self.balances.get((day - DAY, account), (0, 0))
                debit, credit = self.turnover.get((day, account), (Decimal(0), Decimal(0)))
                moves = (debit - credit, self.roubles(account, day, debit) - self.roubles(account, day, credit))
                self.balances[day, account] = tuple((b or 0) + sign * m for b, m in zip(before, moves))

    def turnover_rows(self) -> dict[tuple, tuple]:
        """The turnover mart by (day, account): credit and debit, each in account currency and roubles."""
        return {(day, account): (credit, self.roubles(account, day, credit), debit, self.roubles(account, day, debit))
                for (day, account), (debit, credit) in self.turnover.items() if self.opening < day <= self.end}

    def form_101(self, first: dt.date, last: dt.date) -> dict[tuple, list]:
        """Per (chapter, ledger account, side): rouble, foreign and total sums of the four measures."""
        moved = defaultdict(lambda: [Decimal(0), Decimal(0)])
        for (day, account), sides in self.turnover.items():
            if first <= day <= last:
                for side in (0, 1):
                    moved[account][side] += self.roubles(account, day, sides[side])
        report = {}
        for account, versions in self.accounts.items():
            values = [self.balances.get((first - DAY, account), (None, None))[1], *moved.get(account, (None, None)),
                      self.balances.get((last, account), (None, None))[1]]
            for v in versions:
                if v["data_actual_date"] <= last and v["data_actual_end_date"] >= first:
                    prefix = v["account_number"][:5]
                    chapter = next((c["chapter"] for c in self.chart if str(c["ledger_account"]) == prefix
                                    and c["start_date"] <= first <= (c["end_date"] or dt.date.max)), None)
                    report.setdefault((chapter, prefix, v["char_type"]), []).append((v["currency_code"] in LOCAL, values))
        return {key: [total for m in range(4) for total in self.totals([(local, v[m]) for local, v in members])]
                for key, members in report.items()}

    @staticmethod
    def totals(members: list[tuple[bool, Decimal | None]]) -> list[Decimal | None]:
        """A class's sum is unknown only if all members are of that class and none has a value."""
        sums = []
        for wanted in (True, False):
            known = [(v if local == wanted else Decimal(0)) for local, v in members if local != wanted or v is not None]
            sums.append(sum(known, Decimal(0)) if known else None)
        return [*sums, sum((v for _, v in members if v is not None), Decimal(0))]
