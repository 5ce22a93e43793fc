"""Generators for small random tables full of valid edge cases.

All data is synthetic, including the corrupt files and the SQL injection string.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import make_ledger_tables, make_tx

START = 1_546_300_800
DAY = 86_400

# The last two sort in opposite orders under UTF-8 and UTF-16.
EDGE_CASE_ADDRESSES = [
    *(
        "A",
        "a",
        "A ",
        " A",
        "",
        "A | B",
        "B | A",
        "A | A",
        "A |  | C",
        "B | C | D",
        "1:2:3",
    ),
    *("x' OR '1'='1", "%", "é", "é", "～", "\U0001f600"),
]
ADDRESSES = EDGE_CASE_ADDRESSES + [f"addr{i}" for i in range(400)]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    blocks = [_random_block(rng, height) for height in _heights(rng, 99_980)]
    tables_allowing_duplicates = {
        **_random_ledger(rng),
        "chain_blocks": _to_fetches(blocks),
        "flat_txs": [_random_flat_row(rng) for _ in range(150)],
        "stored_clusters": [
            {
                "id": _random_address(rng),
                "component": rng.choice([7, 7, -3, 2**62, rng.randrange(90)]),
            }
            for _ in range(300)
        ],
        "explorer_requests": [
            {
                "request_id": i,
                "requested_at": _random_timestamp(rng, 5),
                "input_addr": _random_address(rng),
            }
            for i in range(200)
        ],
        "watchlist": [
            {
                "case_id": rng.randrange(8),
                "address": _random_address(rng),
                "added_at": _random_timestamp(rng, 200),
            }
            for _ in range(20)
        ],
    }
    tables = {
        name: _with_duplicates(rng, table)
        for name, table in tables_allowing_duplicates.items()
    }
    return {**tables, "block_files": _random_uploads(rng), **_random_labels(rng)}


def _with_duplicates(rng: Random, table: list[dict]) -> list[dict]:
    rows = table + rng.choices(table, k=len(table) // 5) + [rng.choice(table)] * 30
    rng.shuffle(rows)
    return rows


def _maybe_null(rng: Random, value, null_probability: float = 0.1):
    return None if rng.random() < null_probability else value


def _random_address(rng: Random) -> str | None:
    pool = rng.choices([["hub"], EDGE_CASE_ADDRESSES, ADDRESSES], [1, 1, 10])[0]
    return _maybe_null(rng, rng.choice(pool), 0.07)


def _random_timestamp(rng: Random, days: int) -> datetime:
    offset = timedelta(days=rng.randrange(days), microseconds=rng.choice([-1, 0, 1]))
    return datetime(2019, 1, 1) + offset


def _heights(rng: Random, min_height: int) -> list[int]:
    return [min_height + rng.randrange(40) for _ in range(45)]


def _random_ledger(rng: Random) -> dict[str, list[dict]]:
    def make_outpoints(count: int) -> str:
        return " ".join(
            f"t{rng.randrange(270)}:{rng.randrange(3)}" for _ in range(count)
        )

    def make_outputs(
        count: int, amounts=(0, 1, 546, 547, 5_000, 5_000, 123_457, 10**14)
    ) -> list:
        return [(_random_address(rng), rng.choice(amounts)) for _ in range(count)]

    txs = [
        make_tx(
            f"t{i}",
            make_outpoints(rng.choice([0, 1, 1, 1, 2, 2, 3])),
            make_outputs(rng.randrange(5)),
        )
        for i in range(260)
    ]
    txs += [
        make_tx(f"joint{n}", make_outpoints(7), make_outputs(6, (900, 900, 800, 0)))
        for n in range(6)
    ]
    txs += [
        make_tx(
            f"dust{n}", make_outpoints(1), make_outputs(16, (1, 546, 546, 546, 547))
        )
        for n in range(4)
    ]
    txs += [
        make_tx(f"sweep{n}", f"dust{n % 3}:{n} dust0:{n} {make_outpoints(2)}")
        for n in range(9)
    ]
    payout_outputs = make_outputs(12)
    txs += [
        make_tx(f"payout{n}", "", rng.sample(payout_outputs, rng.choice([5, 7, 12])))
        for n in range(14)
    ]
    peel_outputs = [("kept", 10), (None, 9)]
    txs += [make_tx(f"peel{n}", f"peel{n - 1}:0", peel_outputs) for n in range(23)]
    txs += [
        make_tx(f"fork{n}", f"fork{n - 1}:0" if n else "peel9:0", peel_outputs)
        for n in range(4)
    ]
    txs += [make_tx(f"loop{n}", f"loop{(n + 1) % 6}:0", peel_outputs) for n in range(6)]

    for tx in txs:
        height = 399_980 + rng.randrange(40)
        time = START + DAY * rng.randrange(300)
        for row in tx["tx_inputs"] + tx["tx_outputs"]:
            is_inconsistent = rng.random() < 0.05
            row.update(
                height=height + is_inconsistent, time=time + 40 * DAY * is_inconsistent
            )
        for row in tx["tx_inputs"]:
            row["ntx"] = _maybe_null(rng, rng.randrange(9))
            if row["txid"].startswith("t") and rng.random() < 0.08:
                row.update(
                    rng.choice(
                        [{"prev_n": None}, {"prev_txid": None}, {"coinbase": ""}]
                    )
                )
        for row in tx["tx_outputs"]:
            row["script_type"] = rng.choice(
                ["pubkeyhash", "scripthash", "unknown", None]
            )
    return make_ledger_tables(
        *txs, make_tx("ancient", "nowhere:0", ["A"], height=0, time=-1)
    )


def _random_block(rng: Random, height: int) -> dict:
    def make_nullable_list(make_item, size_bound: int) -> list | None:
        return _maybe_null(
            rng,
            [
                _maybe_null(rng, make_item(i), 0.04)
                for i in range(rng.randrange(size_bound))
            ],
        )

    def make_input(_: int) -> dict:
        if rng.random() < 0.25:
            return {"coinbase": rng.choice(["cb", ""])}
        prev_txid = rng.choice([f"t{rng.randrange(60)}"] * 9 + ["d1" * 32])
        return {
            "txid": _maybe_null(rng, prev_txid, 0.04),
            "vout": _maybe_null(rng, rng.randrange(2), 0.04),
        }

    def make_output(n: int) -> dict:
        addresses = [
            _random_address(rng) for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        ]
        script = {
            "addresses": _maybe_null(rng, addresses),
            "type": _maybe_null(rng, "pubkeyhash"),
        }
        value = _maybe_null(rng, rng.choice([0, 1e-8, 0.29, 50, 20999999.99999999]))
        return {"n": n, "value": value, "scriptPubKey": _maybe_null(rng, script)}

    def make_transaction(_: int) -> dict:
        txid = rng.choice([f"t{rng.randrange(60)}"] * 12 + ["d1" * 32, "d2" * 32, None])
        return {
            "txid": txid,
            "size": _maybe_null(rng, 90),
            "vin": make_nullable_list(make_input, 5),
            "vout": make_nullable_list(make_output, 5),
        }

    return {
        "hash": f"{rng.choice('hhhH')}{height}",
        "height": height,
        "confirmations": rng.randrange(3),
        "time": START + DAY * rng.randrange(90),
        "previousblockhash": _maybe_null(rng, f"h{height - 1}"),
        "nTx": _maybe_null(rng, rng.randrange(7)),
        "difficulty": _maybe_null(rng, rng.choice([1, 2.5e12])),
        "versionHex": _maybe_null(rng, "20000000"),
        "tx": make_nullable_list(make_transaction, 7),
    }


def _to_fetches(blocks: list[dict]) -> list[dict]:
    def lowercase_keys(fields: dict) -> dict:
        return {name.lower(): value for name, value in fields.items()}

    unique_blocks = {(block["hash"], block["confirmations"]): block for block in blocks}
    return json.loads(
        json.dumps(list(unique_blocks.values())), object_hook=lowercase_keys
    )


def _random_uploads(rng: Random) -> list[dict]:
    extra_fields = [
        {},
        {},
        {"Height": 1},
        {"stake": None},
        {"votes": [[1], []]},
        {"seal": {"ok": True}},
    ]
    extra_fields += [
        {"mixed": {"inner": 1}},
        {"mixed": 2},
        {"ratio": 1},
        {"ratio": 1.0},
        {"none": []},
    ]
    blocks = [
        {**_random_block(rng, h), **rng.choice(extra_fields)}
        for h in _heights(rng, 399_990)
    ]
    blocks.append(
        {
            "height": 400_031,
            "tx": [{"fee": 1, "vout": [{"scriptPubKey": {"desc": ""}}]}],
        }
    )
    bodies = [json.dumps(block, indent=rng.choice([None, 2])) for block in blocks]
    bodies += [body[: len(body) // 2] for body in bodies[:3]]
    bodies += [None, "", " \t\r\n", "no answer", "null", "[]", "{}", '{"height": null}']
    bodies += ['{"height": 5, "hash": 5}', '{"height": 5.0}', '{"height": 5} and more']
    rng.shuffle(bodies)
    return [
        {
            "delivery_id": i,
            "file_name": "block.json",
            "landed_at": _random_timestamp(rng, 9),
            "body": body,
        }
        for i, body in enumerate(bodies, -3)
    ]


def _random_flat_row(rng: Random) -> dict:
    def make_delimited(choices: list[str], count: int) -> str:
        return rng.choice([",", ",", ", "]).join(rng.choices(choices, k=count))

    n_inputs = rng.randrange(4)
    n_outputs = rng.randrange(4)
    addresses = [
        _random_address(rng) or "" for _ in range(n_outputs - (rng.random() < 0.2))
    ]
    return {
        "txid": f"t{rng.randrange(60)}",
        "hash": rng.choice(["h", "H"]),
        "height": 399_990 + rng.randrange(20),
        "confirmations": rng.randrange(3),
        "time": START + rng.randrange(2),
        "ntx": _maybe_null(rng, 3),
        "vin_coinbase": "" if n_inputs else "cb",
        "vin_txid": make_delimited([f"t{i}" for i in range(60)] + [""], n_inputs),
        "vin_vout": make_delimited(
            ["0", "0", "1", "1", "01", ""], n_inputs - (rng.random() < 0.1)
        ),
        "vout_value": make_delimited(
            ["0.29", "1.0E-8", "5.0E-9", "12.5", "junk", ""], rng.randrange(4)
        ),
        "vout_n": make_delimited(["0", "0", "1", "1", "01", "x", ""], n_outputs),
        "vout_addresses": f"[{', '.join(addresses)}]",
    }


def _random_labels(rng: Random) -> dict[str, list[dict]]:
    tags = [
        {
            "tag_id": i,
            "address": rng.choice(ADDRESSES),
            "entity": rng.choice(["Ace", "ace", "Acé", "Bolt", None]),
            "category": rng.choice(["exchange", "mixer", "personal", None]),
            "tagged_at": _random_timestamp(rng, 9),
        }
        for i in range(200)
    ]
    reviews = [
        {
            "review_id": i,
            "txid": f"t{rng.randrange(270)}",
            "is_coinjoin": rng.choice([True, False, None]),
            "change_n": rng.choice([0, 1, 9, None]),
        }
        for i in range(150)
    ]
    return {"address_tags": tags, "tx_reviews": reviews}
