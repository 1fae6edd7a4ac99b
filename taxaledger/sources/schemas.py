"""Schemas of the source tables."""

_TAXONOMY_SCHEMA = {
    "cd_nom": "bigint",
    "cd_ref": "bigint",
    "cd_sup": "bigint",
    "regne": "string",
    "classe": "string",
    "ordre": "string",
    "famille": "string",
    "group2_inpn": "string",
    "rang": "string",
    "fr": "string",
    "habitat": "int",
    "lb_nom": "string",
    "nom_complet": "string",
    "nom_vern": "string",
}

_REGISTER_SCHEMA = {
    "ord": "bigint",
    "cd_ref": "bigint",
    "regne": "string",
    "classe": "string",
    "group2_inpn": "string",
    "lb_type_statut": "string",
    "lb_adm_tr": "string",
    "code_statut": "string",
    "rq_statut": "string",
}

# Code and criteria columns of a regional red list: year-round, and per season for birds.
YEARLY_COLUMNS = ("lrr", "lrr_det")
SEASONAL_COLUMNS = ("lrr_n", "lrr_n_det", "lrr_h", "lrr_h_det", "lrr_p", "lrr_p_det")

SCHEMAS: dict[str, dict[str, str]] = {
    "taxref": _TAXONOMY_SCHEMA,
    "taxref_prev": _TAXONOMY_SCHEMA,
    "bdc": _REGISTER_SCHEMA,
    "bdc_prev": _REGISTER_SCHEMA,
    "dep": {"ord": "bigint", "dep": "string", "anc_reg": "string", "reg": "string"},
    "lrn_birds": {
        "ord": "bigint",
        "season": "string",
        "cd_ref": "bigint",
        "rang": "string",
        "statut": "string",
        "criteres": "string",
    },
    "lrr_aura": {"cd_nom": "bigint", **dict.fromkeys(YEARLY_COLUMNS, "string")},
    "lrr_aura_birds": {"cd_nom": "bigint", **dict.fromkeys(SEASONAL_COLUMNS, "string")},
    "lrr_paca_birds": {"cd_nom": "string", **dict.fromkeys(SEASONAL_COLUMNS, "string")},
    "delivery_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "file_kind": "string",
        "line_text": "string",
    },
    "status_updates": {
        "update_id": "bigint",
        "cd_ref": "bigint",
        "lb_type_statut": "string",
        "lb_adm_tr": "string",
        "change_kind": "string",
        "code_statut": "string",
        "rq_statut": "string",
        "issued_at": "timestamp",
        "received_at": "timestamp",
    },
    "extra_lists": {
        "entry_id": "bigint",
        "list_name": "string",
        "cd_nom": "bigint",
        "nom_cite": "string",
    },
}
SCHEMAS |= {
    f"{name}_prev": SCHEMAS[name] for name in SCHEMAS if name.startswith("lrr_")
}


def schema_ddl(table: str) -> str:
    """Return the schema of a source table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )
