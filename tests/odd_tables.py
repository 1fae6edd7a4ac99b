"""Generators for small random source tables that consist mostly of edge cases.

All names, statuses and malformed lines are synthetic test data.
"""

from datetime import UTC, datetime, timedelta
from random import Random

from taxaledger import vocabulary as v
from taxaledger.sources.delivery import STANDARD_LAYOUT
from taxaledger.sources.schemas import SEASONAL_COLUMNS, YEARLY_COLUMNS
from tests.tables import delivery_lines

BLANKS = [None, ""]
IDS = [*range(1, 118), 2**53 + 1, 2**62 + 1]
SKEWED_TAXON_ID = 7
CODES = [*v.THREAT_SCALE, "NA", "DD", "lc", "LC,NT", *BLANKS]
REMARKS = [
    "a",
    "b",
    "É",
    "e",
    " ",
    "NA",
    "null",
    'say "x"; y',
    "two\nlines",
    '"\r\n"',
    *BLANKS * 3,
]
NAMES = [
    "Avis una",
    "avis  UNA",
    "Avis uná",
    "Herba",
    "×Herba nova",
    "Éra",
    "zeta",
    "Ab",
    *BLANKS,
]
COMMON_NAMES = [
    "Merle, merle ,Grive",
    " ,, Élan\t roux,",
    "abeille",
    "Zèbre",
    ",",
    " ",
    *BLANKS,
]
NATIONAL_STATUS_TYPES = [
    v.NATIONAL_RED_LIST,
    v.NATIONAL_PROTECTION,
    v.HABITATS_DIRECTIVE,
    v.BIRDS_DIRECTIVE,
]
DEPARTMENT_LOOKUP = [
    ("Allier", "Auvergne", v.AURA),
    ("Isère", "Rhône-Alpes", v.AURA),
    ("Ain", "Rhône-Alpes", "Ailleurs"),
    ("Isère", "Rhône-Alpes", v.AURA),
    ("Var", v.PACA, v.PACA),
    ("Île", "Île", "Île"),
    ("Ain", "Zone", None),
    ("Étang", "Zone", "Est"),
    (None, "Écluse", "Est"),
    ("Est", "Écluse", "Est"),
    ("", "Zone", "Est"),
    ("Atoll", None, "Océan"),
]
TERRITORIES = [
    *sorted({name for row in DEPARTMENT_LOOKUP for name in row if name}),
    "ISERE",
    "Ecluse",
    *BLANKS,
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    taxref = [_random_taxref_row(rng, cd_nom) for cd_nom in IDS]
    bdc = [_random_status_row(rng) for _ in range(1500)]
    bdc += rng.choices(bdc, k=150)
    updates = [
        _random_status_update(rng, update_id)
        for update_id in rng.sample(range(9000), 500)
    ]
    tables = {
        "taxref": taxref[:-8] + taxref[-2:],
        "taxref_prev": [
            rng.choice([row, row, _random_taxref_row(rng, row["cd_nom"])])
            for row in taxref[4:]
        ],
        "bdc": _add_ord_and_shuffle(rng, bdc),
        "bdc_prev": _add_ord_and_shuffle(
            rng, [rng.choice([row] * 5 + [_random_status_row(rng)]) for row in bdc]
        ),
        "dep": _add_ord_and_shuffle(
            rng,
            [dict(zip(("dep", "anc_reg", "reg"), row)) for row in DEPARTMENT_LOOKUP],
        ),
        "lrn_birds": _add_ord_and_shuffle(
            rng, [_random_bird_row(rng) for _ in range(200)]
        ),
        "lrr_aura": _patch(rng, YEARLY_COLUMNS),
        "lrr_aura_birds": _patch(rng, SEASONAL_COLUMNS),
        "lrr_paca_birds": [
            {**row, "cd_nom": _format_spreadsheet_id(rng, row["cd_nom"])}
            for row in _patch(rng, SEASONAL_COLUMNS)
        ],
        "status_updates": updates + rng.choices(updates, k=60),
        "extra_lists": [
            _random_checklist_entry(rng, entry_id, taxref) for entry_id in range(80)
        ],
    }
    patches = {name: rows for name, rows in tables.items() if name.startswith("lrr_")}
    previous_patches = {
        f"{name}_prev": [*rows[:20], {**rows[20], "cd_nom": rows[21]["cd_nom"]}]
        for name, rows in patches.items()
    }
    return {
        **tables,
        **previous_patches,
        "delivery_lines": _make_delivery_lines(rng, tables),
    }


def _random_taxon_id(rng: Random) -> int | None:
    return rng.choice([SKEWED_TAXON_ID] * 4 + [None, 999] + rng.choices(IDS, k=8))


def _random_classification(rng: Random) -> dict:
    return {
        "regne": rng.choice([v.ANIMALS, v.PLANTS] * 6 + ["Fungi", *BLANKS]),
        "classe": rng.choice(
            [v.BIRDS, v.BIRDS, v.MAMMALS, v.AMPHIBIANS, "Insecta", *BLANKS]
        ),
        "group2_inpn": rng.choice([v.REPTILES, "Autres", "Autres", *BLANKS]),
    }


def _random_taxref_row(rng: Random, cd_nom: int) -> dict:
    name = rng.choice([*NAMES, *[f"Taxon {cd_nom * 7919}"] * 8])
    return {
        "cd_nom": cd_nom,
        "cd_ref": (
            cd_nom
            if cd_nom == SKEWED_TAXON_ID or rng.random() < 0.7
            else _random_taxon_id(rng)
        ),
        "cd_sup": rng.choice(
            [_random_taxon_id(rng), cd_nom - 1, cd_nom - 1, cd_nom + 1]
        ),
        **_random_classification(rng),
        "ordre": rng.choice(
            ["Orthoptera", "Chiroptera", "Odonata", "Carnivora", *BLANKS]
        ),
        "famille": rng.choice([*"ABCDEFGHIJKLÉa", *BLANKS]),
        "rang": rng.choice(
            ["ES"] * 8 + ["SSES", "GN", "GN", "FM", "KD", "RACE", *BLANKS]
        ),
        "fr": rng.choice(["P"] * 12 + ["E", "A", *BLANKS]),
        "habitat": rng.choice([1, 3, 8, None]),
        "lb_nom": name,
        "nom_complet": rng.choice([f"{name} L., 1758", name, *BLANKS]),
        "nom_vern": rng.choice(COMMON_NAMES),
    }


def _random_status_row(rng: Random) -> dict:
    is_national = rng.random() < 0.4
    status_types = NATIONAL_STATUS_TYPES if is_national else v.LOCAL_STATUS_TYPES
    return {
        "cd_ref": _random_taxon_id(rng),
        **_random_classification(rng),
        "lb_type_statut": rng.choice([*status_types * 5, *BLANKS]),
        "lb_adm_tr": rng.choice(
            [*v.MAINLAND_TERRITORIES * 3, "Atoll", *BLANKS]
            if is_national
            else TERRITORIES
        ),
        "code_statut": rng.choice(CODES),
        "rq_statut": rng.choice(REMARKS),
    }


def _random_bird_row(rng: Random) -> dict:
    return {
        "season": rng.choice(v.SEASONS),
        "cd_ref": _random_taxon_id(rng),
        "rang": rng.choice(["ES"] * 4 + [v.POPULATION, *BLANKS]),
        "statut": rng.choice(CODES),
        "criteres": rng.choice(REMARKS),
    }


def _patch(rng: Random, columns: tuple[str, ...]) -> list[dict]:
    rows = [
        {"cd_nom": _random_taxon_id(rng), **{c: rng.choice(CODES) for c in columns}}
        for _ in range(30)
    ]
    return rows + rng.choices(rows, k=8) + [{"cd_nom": 1}]


def _format_spreadsheet_id(rng: Random, value: int | None) -> str | None:
    formats = ["{}", " {} ", "{}.0", "{}0e-1", "+{}", "{}.5", "{} ?", "n/a", ""]
    return None if value is None else rng.choice(formats).format(value)


def _random_status_update(rng: Random, update_id: int) -> dict:
    issued_at = datetime(2025, 1, 5, tzinfo=UTC) + timedelta(
        hours=12 * rng.randrange(60)
    )
    delay = timedelta(days=rng.choice([-1, 0, 1, 90]), microseconds=rng.randrange(2))
    status = _random_status_row(rng)
    if rng.random() < 0.4:
        status |= {
            "cd_ref": SKEWED_TAXON_ID,
            "lb_type_statut": v.REGIONAL_RED_LIST,
            "lb_adm_tr": "Est",
        }
        status["code_statut"] = rng.choice(["CR", "CR", "LC", None])
    return {
        **status,
        "update_id": update_id,
        "change_kind": rng.choice(["set"] * 10 + ["withdraw"] * 4 + ["SET", None]),
        "issued_at": rng.choice([issued_at] * 15 + [None]),
        "received_at": issued_at + delay,
    }


def _random_checklist_entry(rng: Random, entry_id: int, taxref: list[dict]) -> dict:
    name = rng.choice(taxref)[rng.choice(["lb_nom", "nom_complet"])] or ""
    return {
        "entry_id": entry_id,
        "list_name": rng.choice(["wetland", "invasive"]),
        "cd_nom": rng.choice([None, None, _random_taxon_id(rng)]),
        "nom_cite": rng.choice(
            [name, f"\N{NO-BREAK SPACE}{name.upper()} ", name[1:] + "ë", None]
        ),
    }


def _add_ord_and_shuffle(rng: Random, rows: list[dict]) -> list[dict]:
    """Assign non-contiguous `ord` values in input order, then shuffle the rows."""
    return rng.sample(
        [{**row, "ord": 100 * n} for n, row in enumerate(rows)], len(rows)
    )


def _make_delivery_lines(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    files = {
        ("bdc", "bad header.csv"): ['"CD_REF,REGNE', "1,Animalia", "", 'a"b'],
        ("bdc", "header only.csv"): ["CD_REF,UNUSED"],
        ("dep", "blank header.csv"): ["\N{BYTE ORDER MARK}", "x"],
        ("notes", "notes.csv"): [
            'Flag;Weight;flag;"a ""b"""',
            "TRUE;1;x;-3",
            "false;2e-1;y;4",
        ],
        ("lrn_n", "headless.csv"): ["dropped below", "1;ES;LC;"],
    }
    for kind, layout in STANDARD_LAYOUT.items():
        bird_rows = [
            row for row in tables["lrn_birds"] if row["season"].lower() == kind[-1]
        ]
        rows = sorted(tables.get(kind, bird_rows), key=lambda row: row.get("ord", 0))
        rows += rng.choices(rows, k=5)
        midpoint = len(rows) // 2
        delimiter = layout.dialect.delimiter
        for name, file_rows in (
            (f"Z/{kind}.csv", rows[:midpoint]),
            (f"é (2)/{kind}.csv", rows[midpoint:]),
        ):
            columns = rng.sample([*layout.columns, "extra"], len(layout.columns) + 1)
            files[kind, name] = _make_file_lines(rng, file_rows, columns, delimiter)
    return [
        line for line in delivery_lines(files) if line["line_text"] != "dropped below"
    ]


def _make_file_lines(
    rng: Random, rows: list[dict], columns: list[str], delimiter: str
) -> list[str]:
    def format_field(value: object, padding: str = "") -> str:
        text = (
            " ".join(("null" if value is None else str(value)).splitlines()) + padding
        )
        should_quote = delimiter in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
    lines = [bom + delimiter.join(format_field(name.upper()) for name in columns)]
    for row in rows:
        line = delimiter.join(
            format_field(row.get(c), rng.choice(["", "", " "])) for c in columns
        )
        lines.append(line)
        if rng.random() < 0.1:
            lines.append(
                rng.choice(["", line[:-9], line + delimiter, f'"{line}', f' "x"{line}'])
            )
    return lines
