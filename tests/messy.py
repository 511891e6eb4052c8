"""Generate small input tables covering the data quality issues the jobs must tolerate.

All data is synthetic, including the deliberately malformed JSON. Values are sampled from short lists
to produce duplicate keys, tied measures, sums that cancel out and means on exact rounding midpoints.
"""

import json
import random
from datetime import date, datetime, timedelta

from stallbook.plans.ledger.fields import SOURCE_FIELDS

ACCOUNTS = ["Зорвина", "ЗОРВИНА", "shop", "Shop", "shop ", "0", "007", "", 'a,"b"\\']
PRODUCTS = [0, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, -4, 5_000_000_000]
FAMILIES = ["wild1", "wild1", "wild2", "WILD2", "wild3", "wild1 "]
CATEGORIES = ["Чай", "Чай", "Чай ", "чай", "Шапки", ""]
AMOUNTS = [
    "0",
    "0",
    "0.01",
    "0.50",
    "1",
    "1.50",
    "-1.50",
    "33.33",
    "50",
    "100",
    "100.01",
    "-100",
    "999.99",
    "2500.25",
]
REASONS = [
    "Погашение ЗАЙМА",
    "ЗАЁМ",
    "заем",
    "про кредитный\nлимит",
    "штраф",
    "штраф ",
    "",
]
DAYS = [
    date.fromisoformat(text)
    for text in (
        "2025-11-02 2025-11-03 2025-11-30 2025-12-01 2025-12-07 2025-12-28 2025-12-29 2025-12-30 2025-12-31 "
        "2026-01-01 2026-01-02 2026-01-07 2026-01-20 2026-01-21 2026-01-24 2026-01-25 2026-01-26 2026-01-26 "
        "2026-01-27 2026-01-27 2026-01-27 2026-01-28 2026-01-29"
    ).split()
]
CELLS = [
    "1",
    " 2 ",
    "003",
    "4.0",
    "5,005",
    "-1,5",
    "1.",
    "1e3",
    "12 шт",
    "٣",
    "7\n",
    "\t8",
    "",
    "  ",
    "итого",
    "9999999999.995",
    "99999999999999999999",
    "2147483648",
    "5000000000",
]
NOTES = [
    'say "hi"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    " padded ",
    "#hash",
    '"',
    "",
    "null",
    "\\N",
]
MALFORMED_BODIES = [
    None,
    "",
    " \t\r\n",
    "null",
    "5",
    '"text"',
    "{}",
    "[]",
    "[[]]",
    "[1]",
    "[null]",
    '[{},""]',
    "[{}] x",
    "[{}][{}]",
    "[{}],[{}]",
    "[{}]]",
    "[{'a':1}]",
    '[{"a":01}]',
    '[{"a":"\\x"}]',
    "<html></html>",
    '{"errors":["limit"]}',
    '{"data":null}',
    '{"data":[]}',
    '{"data":{"products":{}}}',
    '{"cards":[3]}',
    '{"adverts":"none"}',
]

# JSON fragments are stored as strings to control their exact serialized form.
JSON_NUMBERS = [
    "0",
    "12",
    "12.5",
    "1.005",
    "-2.345",
    "999.99",
    "999.991",
    "1e3",
    "15000000.25",
    "12345678901.5",
]
JSON_NON_NUMBERS = [
    "null",
    "true",
    '"12"',
    '"1000,50"',
    '" 7 "',
    '"1e5"',
    '""',
    '"н/д"',
    "[1]",
    '{"a":1}',
]


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one(self, values, null_share: float = 0.1):
        return (
            None
            if self.random.random() < null_share
            else self.random.choice(list(values))
        )

    def any(self, values):
        return self.one(values, 0)

    def srid(self):
        return self.one(
            ["", "hot", "hot", "HOT"] * 4 + [f"s{index}" for index in range(60)]
        )

    def moment(self, null_share: float = 0.1):
        timestamps = [
            datetime(2026, 1, 27) + timedelta(seconds=offset)
            for offset in (-90, 0, 0.5, 1, 59, 61, 9000, 400000.9)
        ]
        return self.one(timestamps, null_share)

    def rows(self, count: int, row_factory) -> list[dict]:
        records = [row_factory() for _ in range(count)]
        return records + self.random.sample(records, count // 10)

    def amounts(self, *names: str, null_share: float = 0.2) -> dict:
        return {name: self.one(AMOUNTS, null_share) for name in names}

    def counts(self, *names: str) -> dict:
        return {name: self.one([0, 0, 1, 2, 3, 10, -1]) for name in names}

    def ledger_line(self) -> dict:
        return {
            "rrd_id": self.any(range(40)),
            "realizationreport_id": self.one([1, 2]),
            "account": self.any(ACCOUNTS),
            "date_from": self.one(DAYS),
            "create_dt": self.one(DAYS),
            "srid": self.srid(),
            "nm_id": self.one(PRODUCTS),
            "subject_name": self.one(CATEGORIES),
            "doc_type_name": self.one(
                ["Продажа", "Продажа", "Возврат", "продажа", "Возврат ", ""]
            ),
            "supplier_oper_name": self.one(["Логистика", "Продажа"]),
            "bonus_type_name": self.one(REASONS),
            "office_name": self.one(["Север", "Юг"]),
            "order_dt": self.moment(0.5),
            "sale_dt": self.moment(),
            "quantity": self.one([0, 1, 2, -1]),
            "commission_percent": self.one(["10", "20.25", "30.50"]),
            **self.amounts(
                "retail_amount", "ppvz_for_pay", "delivery_rub", "penalty", "deduction"
            ),
            **self.amounts("storage_fee", "acceptance", "cashback_discount"),
        }

    def funnel_record(self, record_id: int) -> dict:
        period_end = self.any(DAYS)
        product = {
            "vendorCode": self.one([*FAMILIES, "xwild4d_wild5", "wild5wild6", "plain"]),
            "title": self.one(
                [
                    "Чай зелёный",
                    "ЧАЙ чёрный",
                    "Шапка",
                    "",
                    "я" * 255,
                    "я" * 256,
                    *NOTES[:4],
                ]
            ),
            "subjectName": self.one(CATEGORIES),
            "productRating": self.one(["4.5"]),
            "stocks": self.one(
                [{"wb": 0, "mp": 0}] * 3 + [self.counts("wb", "mp", "balanceSum")] * 2
            ),
        }
        selected = {
            "period": self.one(
                [
                    {
                        "start": self.any([period_end, period_end, DAYS[0]]),
                        "end": period_end,
                    }
                ],
                0.05,
            ),
            **self.counts(
                "openCount",
                "cartCount",
                "orderCount",
                "orderSum",
                "buyoutCount",
                "buyoutSum",
            ),
            **self.counts("cancelCount", "cancelSum"),
            **self.amounts("avgPrice"),
            "timeToReady": self.one([self.counts("days", "hours", "mins")]),
        }
        return {
            "record_id": record_id,
            "account": self.any(ACCOUNTS),
            "load_date": period_end + timedelta(self.any([0, 1, 1, 1, 2, 28, 29])),
            "nm_id": self.one(PRODUCTS),
            "product": self.one([product]),
            "statistic": self.one([{"selected": self.one([selected], 0.03)}], 0.03),
        }

    def json_object(self, fields: dict[str, list[str]]) -> str:
        """Build a JSON object by sampling each field's fragments, with occasional invalid or missing fields."""
        members = [
            f'"{name}":{self.any(JSON_NON_NUMBERS if self.random.random() < 0.07 else fragments)}'
            for name, fragments in fields.items()
            if self.random.random() > 0.04
        ]
        return "{" + self.any([",", " ,\n"]).join(members) + "}"

    def json_record(self, feed: str) -> str:
        def to_json_strings(values) -> list[str]:
            return [
                json.dumps(str(value), ensure_ascii=self.any([True, False]))
                for value in values
            ]

        ids = list(map(str, PRODUCTS))
        small_numbers = ["0", "1", "2", "3", "2.0"]
        statuses = ["9", "11", "7", "8", "4"]
        if feed == "ledger":
            timestamps = [
                "2025-11-03",
                "2025-11-03T23:30:00+03:00",
                "2025-11-03T01:02:03Z",
                "2026-02-30T10:00:00",
                "2025",
            ]
            values_by_type = {
                "date": to_json_strings(timestamps),
                "timestamp_ntz": to_json_strings(timestamps),
                "string": [*to_json_strings(NOTES), "7", "1.25"],
            }
            values_by_type["boolean"] = ["true", "false", "0", "0.35", '"false"', '"0"']
            fields = {
                name: values_by_type.get(data_type, JSON_NUMBERS)
                for name, data_type in SOURCE_FIELDS.items()
            }
            fields.update(
                dict.fromkeys(
                    ["ppvz_for_pay", "delivery_rub", "penalty", "deduction"],
                    AMOUNTS[:3] * 4,
                )
            )
            fields["penalty"] = fields["penalty"] + JSON_NUMBERS
            keys = {
                "realizationreport_id": ["1", "2001"],
                "rrd_id": ["1", "2", "3", "77"],
                "srid": ['"a"', "null"],
            }
            return self.json_object(
                {**fields, **keys, self.any(["Penalty", "new.field"]): ["1", "null"]}
            )
        if feed == "funnel_month":
            end_dates = [
                "2024-12-31",
                "2025-01-01",
                "2025-12-31",
                "2026-01-01",
                "2026-01-26",
                "2026-01-27",
                "2026-01-28",
            ]
            period = self.json_object(
                {
                    "start": to_json_strings(["2025-12-01", "2026-01-01"]),
                    "end": to_json_strings(end_dates),
                }
            )
            selected = {
                "period": [period],
                "orderCount": small_numbers,
                "orderSum": small_numbers,
                "avgPrice": JSON_NUMBERS,
            }
            selected["timeToReady"] = [
                self.json_object({"days": small_numbers, "mins": small_numbers})
            ]
            product = {
                "nmId": ids,
                "title": to_json_strings(["я" * 256, *NOTES]),
                "vendorCode": to_json_strings(FAMILIES),
            }
            product.update(
                productRating=JSON_NUMBERS,
                stocks=[self.json_object({"wb": small_numbers})],
            )
            statistic = self.json_object({"selected": [self.json_object(selected)]})
            return self.json_object(
                {"product": [self.json_object(product)], "statistic": [statistic]}
            )
        if feed == "cards":
            values = [
                '["20"]',
                "[10]",
                '[" 5 ","7"]',
                '["007"]',
                "[]",
                "null",
                '"20"',
                "20",
                "[20.0]",
                '["10.0"]',
                "[null]",
                '["1234567890"]',
                '["20\\n"]',
                "[-5]",
                '[1.50,1E+2,-0,true,"a\\"1.0",[1],{"b":2}]',
                "2.50",
                "false",
            ]
            attribute = {
                "name": to_json_strings(
                    ["Ставка НДС", "Ставка НДС", "ставка ндс", "Цвет"]
                ),
                "value": values,
            }
            items = [
                self.one([self.json_object(attribute)], 0.05) or "1.5"
                for _ in range(self.any([0, 1, 2, 3]))
            ]
            return self.json_object(
                {"nmID": ids, "characteristics": [f"[{','.join(items)}]"]}
            )
        if feed == "campaigns_unified":
            return self.json_object(
                {
                    "advertId": ids,
                    "status": statuses,
                    "type": small_numbers,
                    "nmId": ids,
                }
            )
        if feed == "campaigns_manual":
            return self.json_object({"id": ids, "status": statuses})
        if feed == "ad_stats":
            nested_json = '[{"sum":0.0,"big":123456789012345678901234567890.10,"note":null,"text":"1.50 \\"2.0\\" \\\\"}]'
            return self.json_object(
                {"advertId": ids, "sum": JSON_NUMBERS, "days": [nested_json]}
            )
        return self.json_object(
            {
                "account": to_json_strings(ACCOUNTS[:3]),
                "order_id": ids,
                "supply_id": to_json_strings(["SUP-7100", 1]),
            }
        )

    def page(self, page_id: int) -> dict:
        envelopes = {
            "ledger": "[%s]",
            "funnel_month": '{"data":{"products":[%s]}}',
            "cards": '{"cursor":{"total":1},"cards":[%s]}',
            "campaigns_unified": " [%s]\n",
            "campaigns_manual": '{"adverts":[%s]}',
            "ad_stats": "[%s]",
            "supply_orders": "[%s]",
            "unknown": "[%s]",
        }
        feed = self.any(envelopes)
        body = envelopes[feed] % ",".join(
            self.json_record(feed) for _ in range(self.any([0, 1, 3, 8]))
        )
        period_start = self.one(
            [date(2026, 1, 27)] * 3
            + [date(2026, 1, 19), date(2026, 1, 5), date(2026, 1, 1)]
        )
        return {
            "page_id": page_id,
            "feed": feed,
            "account": self.any(ACCOUNTS[:3]),
            "load_date": self.any(
                [date(2025, 12, 29), date(2026, 1, 26), date(2026, 1, 29)]
                + [date(2026, 1, 28)] * 3
            ),
            "period_start": period_start,
            "period_end": period_start and period_start + timedelta(self.any([6, 26])),
            "body": self.any(
                [body] * 6
                + [
                    body[: len(body) * 3 // 4],
                    self.any(MALFORMED_BODIES),
                    self.any(MALFORMED_BODIES),
                ]
            ),
        }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    gen = _MessyDataGenerator(seed)

    def make_order() -> dict:
        keys = {
            "srid": gen.srid(),
            "article_id": gen.one(PRODUCTS),
            "date": gen.one(DAYS),
        }
        return {**keys, **gen.amounts("price_with_disc"), "loaded_at": gen.moment(0)}

    def make_product_day() -> dict:
        return {
            "article_id": gen.one(PRODUCTS),
            "date": gen.one(DAYS),
            "account": gen.one(ACCOUNTS),
            **gen.counts("orders_count", "sales_count"),
            **gen.amounts(
                "orders_sum_rub",
                "sales_sum",
                "purchase_price",
                "net_profit",
                "sum_net_profit",
            ),
            **gen.amounts(
                "profit_by_cond_orders", "profit_by_cond_sales", "profit_by_orders"
            ),
            **gen.amounts("adv_spend", "bonuses", null_share=0.6),
        }

    def make_article(nm_id: int) -> dict:
        account, vendor_code, category = (
            gen.one(values) for values in (ACCOUNTS[:6], FAMILIES, CATEGORIES)
        )
        return {
            "nm_id": nm_id,
            "account": account,
            "local_vendor_code": vendor_code,
            "subject_name": category,
        }

    def make_cost_price() -> dict:
        return {
            "local_vendor_code": gen.one(FAMILIES),
            "date": gen.one(DAYS),
            **gen.amounts("purchase_price"),
        }

    def make_advert_spend() -> dict:
        keys = {
            "advert_id": gen.one(range(5)),
            "date": gen.one(DAYS),
            "upd_time": gen.moment(),
        }
        payment_type = gen.one(
            ["Баланс", "Баланс", "Бонусы", "Кэшбэк", "бонусы", "Кэшбэк "]
        )
        return {**keys, "payment_type": payment_type, **gen.amounts("upd_sum")}

    def make_advert_stat() -> dict:
        keys = {"campaign_id": gen.one(range(4)), "date": gen.one(DAYS)}
        return {
            **keys,
            "account": gen.one(ACCOUNTS[:6]),
            "article_id": gen.one(PRODUCTS),
        }

    def make_rate_sheet_row(row_no: int) -> dict:
        percents = {
            f"{scheme}_individual_conditions": gen.one(["10", "19", "20.25"])
            for scheme in ("fbo", "fbs")
        }
        keys = {
            "subject_name": gen.one([*CATEGORIES, "я" * 256]),
            "date_from": gen.one(DAYS[5:13]),
        }
        return {"row_no": row_no, "upload_no": row_no // 20, **keys, **percents}

    def make_unit_sheet_row(row_no: int) -> dict:
        cells = {
            name: gen.one(CELLS)
            for name in ("article", "price", "purchase_cost", "vat")
        }
        return {
            "row_no": row_no,
            **cells,
            "product_name": gen.one(NOTES),
            "note": gen.one(NOTES),
        }

    records = [gen.funnel_record(record_id) for record_id in range(700)]
    return {
        "daily_ledger": gen.rows(900, gen.ledger_line),
        "funnel_records": records
        + [{**record, "record_id": -record["record_id"]} for record in records[1:60]],
        "api_pages": [gen.page(index * 7) for index in range(500)],
        "mp_orders": gen.rows(500, make_order),
        "mp_sales": gen.rows(
            500,
            lambda: {**make_order(), "is_realization": gen.one([True, True, False])},
        ),
        "articles": [
            make_article(nm_id) for nm_id in (0, 1, 2, 3, 4, 5, 6, 7, 77, 5_000_000_000)
        ],
        "cost_price": gen.rows(200, make_cost_price),
        "product_days": gen.rows(700, make_product_day),
        "advert_spend": gen.rows(600, make_advert_spend),
        "advert_stat": gen.rows(150, make_advert_stat),
        "rate_sheet": [make_rate_sheet_row(row_no) for row_no in range(50)],
        "unit_sheet": [make_unit_sheet_row(row_no) for row_no in range(2, 150)],
    }
