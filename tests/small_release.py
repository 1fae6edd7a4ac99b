"""Test data for two releases with three regions and a few taxa, small enough to verify by hand."""

from taxaledger import vocabulary as v

PN = v.NATIONAL_PROTECTION
LRN = v.NATIONAL_RED_LIST
PR = v.REGIONAL_PROTECTION
LRR = v.REGIONAL_RED_LIST
PD = v.DEPARTMENTAL_PROTECTION
RHONE = "Rhône"
AUVERGNE = "Auvergne"
ECOUVES = "Écouves"

_PLANT = {"regne": v.PLANTS, "group2_inpn": "Fleurs"}
_MAMMAL = {"regne": v.ANIMALS, "classe": v.MAMMALS, "group2_inpn": "Mammifères"}
_BIRD = {"regne": v.ANIMALS, "classe": v.BIRDS, "group2_inpn": "Oiseaux"}


def make_small_release() -> dict[str, list[dict]]:
    """Return the source table rows, keyed by table name."""
    carnivore = {"ordre": "Carnivora", "habitat": 3, **_MAMMAL}
    taxref_by_id = {
        1: _make_taxref_row(
            1, "Rosa alba", 77, "Rosaceae", "Rose,  rose , Églantine", _PLANT
        ),
        2: _make_taxref_row(2, "Rosa nivea", None, None, None, _PLANT) | {"cd_ref": 1},
        3: _make_taxref_row(3, "Lynx lynx", 4, "Felidae", "Lynx", carnivore),
        4: _make_taxref_row(4, "Pica pica", None, "Corvidae", "Rose", _BIRD),
        5: _make_taxref_row(5, "rosa  ALBA", 1, None, None, _PLANT) | {"fr": "A"},
        6: _make_taxref_row(6, "", None, None, None, _BIRD) | {"cd_ref": 2},
    }
    taxref_by_id[1]["nom_complet"] = "Rosa alba L."
    statuses = [
        _make_status_row(1, 1, PN, "France", "NV1"),
        _make_status_row(2, 1, LRN, "France", "VU"),
        _make_status_row(3, 1, LRN, "France", "EN"),
        _make_status_row(4, 1, LRN, "Guyane", "LC"),
        _make_status_row(5, 1, LRR, v.AURA, "NT"),
        _make_status_row(6, 1, LRR, RHONE, "CR"),
        _make_status_row(7, 1, PD, "Orne", "P1") | {"rq_statut": "cueillette"},
        _make_status_row(8, 1, v.ZNIEFF_DETERMINANT, "Ain", "true"),
        _make_status_row(9, 3, LRR, RHONE, "EN"),
        _make_status_row(10, 3, LRR, ECOUVES, "VU"),
        _make_status_row(11, 3, PR, "Ouest", "R1"),
        _make_status_row(12, 4, LRR, AUVERGNE, "VU"),
        _make_status_row(13, 4, LRN, "France", "LC"),
        _make_status_row(14, 2, v.ZNIEFF_DETERMINANT, "ecouves", "true"),
        _make_status_row(15, 5, PR, RHONE, "R2") | {"classe": "Liliopsida"},
        _make_status_row(16, 99, LRR, "Ouest", "DD"),
    ]
    departments = [
        ("Ain", RHONE, v.AURA),
        ("Cantal", AUVERGNE, v.AURA),
        ("Orne", ECOUVES, "Ouest"),
    ]
    return {
        "dep": [
            {"ord": n, "dep": dep, "anc_reg": former_region, "reg": current_region}
            for n, (dep, former_region, current_region) in enumerate(departments)
        ],
        "taxref": list(taxref_by_id.values()),
        "taxref_prev": [
            taxref_by_id[1],
            taxref_by_id[2] | {"cd_ref": 2},
            taxref_by_id[3] | {"nom_vern": "Loup-cervier"},
            taxref_by_id[5] | {"cd_ref": 1},
            taxref_by_id[6],
            {"cd_nom": 7, "cd_ref": 7},
        ],
        "bdc": statuses,
        "bdc_prev": [
            statuses[0] | {"rq_statut": "ancien"},
            _make_status_row(2, 2, LRN, "France", "NT"),
            _make_status_row(3, 7, LRN, "France", "VU"),
            *statuses[3:5],
            _make_status_row(6, 1, LRR, RHONE, "EN"),
            *statuses[6:],
        ],
        "lrn_birds": [
            {"ord": 1, "season": "N", "cd_ref": 4, "rang": "ES", "statut": "NT"}
        ],
        "lrr_aura": [{"cd_nom": 3, "lrr": "CR"}, {"cd_nom": 7, "lrr": "VU"}],
        "lrr_aura_prev": [{"cd_nom": 3, "lrr": "EN"}, {"cd_nom": 7, "lrr": "VU"}],
        "lrr_paca_birds": [
            {"cd_nom": "n/a", "lrr_n": "LC"},
            {"cd_nom": " 2.0 ", "lrr_n": "LC"},
        ],
        "extra_lists": [
            {"entry_id": 1, "list_name": "wetland", "cd_nom": 2},
            {"entry_id": 2, "list_name": "invasive", "nom_cite": " ROSA alba l."},
            {"entry_id": 3, "list_name": "wetland", "nom_cite": "Rosa alba"},
            {"entry_id": 4, "list_name": "invasive", "nom_cite": "Linx lynx"},
        ],
    }


def _make_taxref_row(
    cd_nom, name, parent_id, family, common_names, classification
) -> dict:
    name_fields = {"lb_nom": name, "famille": family, "nom_vern": common_names}
    key_fields = {"cd_nom": cd_nom, "cd_ref": cd_nom, "cd_sup": parent_id}
    return {**key_fields, **name_fields, **classification, "rang": "ES", "fr": "P"}


def _make_status_row(position, taxon_id, status_type, territory, code) -> dict:
    status = {
        "lb_type_statut": status_type,
        "lb_adm_tr": territory,
        "code_statut": code,
    }
    return {
        "ord": position,
        "cd_ref": taxon_id,
        **status,
        **{3: _MAMMAL, 4: _BIRD}.get(taxon_id, _PLANT),
    }
