"""End-to-end release tests from text files to CSV, with synthetic data and hand-computed results."""

import re
from pathlib import Path

import pytest

from taxaledger.cli import main
from taxaledger.plans.regional import fauna_regional_statuses
from taxaledger.plans.release import fauna_release, flora_release
from taxaledger.sinks import european_csv
from taxaledger.sinks.dataset import Dataset
from tests.compare import assert_rows, read_export_text

PACA = "Provence-Alpes-Côte-d'Azur"

TAXONOMY = """\
CD_NOM;CD_REF;REGNE;RANG;FR;CLASSE;ORDRE;GROUP2_INPN;HABITAT;LB_NOM;NOM_VERN
1;1;Animalia;ES;P;Aves;Passeriformes;Oiseaux;3;Avis una;Merle
2;1;Animalia;ES;P;Aves;Passeriformes;Oiseaux;3;Avis vetus;Merle
3;3;Animalia;ES;P;Mammalia;Carnivora;Mammifères;8;Fera una;Loutre
4;4;Animalia;ES;P;Mammalia;Cetacea;Mammifères;1;Fera marina;Dauphin
5;5;Animalia;ES;P;;Squamata;Reptiles;3;Serpens unus;
6;6;Animalia;ES;A;Insecta;Odonata;Insectes;2;Musca absens;Agrion
7;7;Animalia;SSES;P;Aves;Passeriformes;Oiseaux;3;Avis una minor;
10;10;Plantae;ES;P;Equisetopsida;Rosales;Angiospermes;3;Herba una;Rosier
11;11;Plantae;GN;P;Equisetopsida;Rosales;Angiospermes;3;Herba;
12;12;Plantae;cut short
"""

REGISTER = f"""\
CD_REF,REGNE,CLASSE,GROUP2_INPN,LB_TYPE_STATUT,LB_ADM_TR,CODE_STATUT,RQ_STATUT
1,Animalia,Aves,Oiseaux,Liste rouge nationale,France métropolitaine,CR,
1,Animalia,Aves,Oiseaux,Directive Oiseaux,France,CDO1,
3,Animalia,Mammalia,Mammifères,Directive Habitat,France,CDH4,a
3,Animalia,Mammalia,Mammifères,Directive Habitat,France métropolitaine,CDH2,null
3,Animalia,Mammalia,Mammifères,Directive Habitat,France,CDH4,a
3,Animalia,Mammalia,Mammifères,Protection nationale,Guadeloupe,GX,
5,Animalia,,Reptiles,Protection nationale,France,N2,
5,Animalia,,Reptiles,Liste rouge nationale,France métropolitaine,NT,
10,Plantae,,,Liste rouge nationale,Guadeloupe,VU,b
10,Plantae,,,Liste rouge nationale,France métropolitaine,LC,
1,Animalia,Aves,Oiseaux,Liste rouge régionale,Bretagne,EN,c
3,Animalia,Mammalia,Mammifères,Liste rouge régionale,Bretagne,VU,
3,Animalia,Mammalia,Mammifères,Liste rouge régionale,Auvergne,CR,
5,Animalia,,Reptiles,Liste rouge régionale,Auvergne,EN,
6,Animalia,Insecta,Insectes,Liste rouge régionale,Auvergne-Rhône-Alpes,DD,
3,Animalia,Mammalia,Mammifères,Protection régionale,Bretagne,R1,d
3,Animalia,Mammalia,Mammifères,Protection régionale,Bretagne,R2,e
4,Animalia,Mammalia,Mammifères,ZNIEFF Déterminantes,Var,true,f
4,Animalia,Mammalia,Mammifères,ZNIEFF Déterminantes,{PACA},true,g
4,Animalia,Mammalia,Mammifères,ZNIEFF Déterminantes,Var,true,f
10,Plantae,,,Protection départementale,Isère,V38a,h
10,Plantae,,,Protection départementale,Isère,V38b,
10,Plantae,,,Protection départementale,Ain,V01,
10,Plantae,,,Protection départementale,Atlantide,V99,
10,Plantae,,,ZNIEFF Déterminantes,Auvergne-Rhône-Alpes,true,
10,Plantae,,,Protection régionale,Bretagne,R3,j
10,Plantae,,,Protection régionale,Bretagne,R4,k
10,Plantae,,,Liste rouge régionale,Bretagne,NT,
"""

DEPARTMENTS = f"""\
dep;anc_reg;reg
Allier;Auvergne;Auvergne-Rhône-Alpes
Isère;Rhône-Alpes;Auvergne-Rhône-Alpes
Ain;Rhône-Alpes;Auvergne-Rhône-Alpes
Var;{PACA};{PACA}
Finistère;Bretagne;Bretagne
"""

FILES = {
    "taxref": TAXONOMY.replace(";", "\t"),
    "bdc": REGISTER,
    "dep": DEPARTMENTS,
    "lrn_n": "CD_REF;RANG;STATUT;CRITERES\n1;ES;LC;null\n1;POP;EN;D\n",
    "lrn_h": "CD_REF;RANG;STATUT;CRITERES\n1;ES;NA;\n1;SSES;DD;\n",
    "lrn_p": "CD_REF;RANG;STATUT;CRITERES\n7;SSES;NT;\n",
    "lrr_aura": "CD_NOM;LRR;LRR_det\n3;NT;i\n998;EN;\n",
    "lrr_aura_birds": "CD_NOM;LRR_N;LRR_H\n2;VU;LC\n999;CR;\n",
    "lrr_paca_birds": "CD_NOM;LRR_N\n1;LC\n2.0;NT\nx;DD\n",
    "new_birds": "CD_NOM,LRR_P\n2,VU\n",
}

EXPECTED_FAUNA_LIST = [
    "Groupe=Avifaune|CD_REF=1|LRN_N=LC|LRN_N_det=NA|LRN_H=NA, DD|LRN_H_det=, |DO=CDO1",
    "Groupe=Avifaune|CD_REF=7|LRN_P=NT",
    "Groupe=Mammifères|CD_REF=3|DH=CDH4, CDH2|DH_det=a, a",
    "Groupe=Reptiles|CD_REF=5|PN=N2|LRN=NT",
]

EXPECTED_FAUNA_REGIONS = [
    "REGION=Auvergne|CD_REF=1|LRR_N=VU|LRR_H=LC",
    "REGION=Auvergne|CD_REF=3|LRR=NT|LRR_det=i",
    "REGION=Auvergne|CD_REF=6|LRR=DD",
    "REGION=Auvergne|LRR=EN|LRR_N=CR",
    "REGION=Bretagne|CD_REF=1|LRR_N=EN|LRR_N_det=c",
    "REGION=Bretagne|CD_REF=3|PR=R1, R2|PR_det=d , e|LRR=VU",
    f"REGION={PACA}|CD_REF=1|LRR_N=LC",
    f"REGION={PACA}|CD_REF=1|LRR_N=NT",
    f"REGION={PACA}|CD_REF=4|ZNIEFF=Oui|ZNIEFF_det=f ; g",
    f"REGION={PACA}|LRR_N=DD",
    "REGION=Rhône-Alpes|CD_REF=1|LRR_N=VU|LRR_H=LC",
    "REGION=Rhône-Alpes|CD_REF=3|LRR=NT|LRR_det=i",
    "REGION=Rhône-Alpes|CD_REF=6|LRR=DD",
    "REGION=Rhône-Alpes|LRR=EN|LRR_N=CR",
]

EXPECTED_FLORA_LIST = ["CD_REF=11", "CD_REF=10|LRN=VU, LC|LRN_det=b"]

EXPECTED_FLORA_REGIONS = [
    "REGION=Auvergne|CD_REF=10|ZNIEFF=Oui",
    "REGION=Bretagne|CD_REF=10|PR=R3, R4|PR_det=j, k|LRR=NT",
    "REGION=Rhône-Alpes|CD_REF=10|PD=Ain : V01, Isère : V38a , V38b|PD_det=h|ZNIEFF=Oui",
]


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("delivery")
    for kind, text in FILES.items():
        (folder / kind).mkdir()
        (folder / kind / "liste (été).csv").write_text(text, encoding="utf-8-sig")
    return str(folder)


def read_exported_records(spark, output_dir: Path, layer: str) -> list[str]:
    """Return a layer's CSV records in file order, omitting nulls and pass-through name columns."""
    text = read_export_text(Dataset(spark, str(output_dir)).path(f"{layer}.csv"))
    header, *records = (re.findall('"[^"]*"|[^;]+', line) for line in text.splitlines())
    passthrough_cols = ("LB_NOM", "NOM_VERN", "CLASSE", "ORDRE")
    return [
        "|".join(
            f"{name}={cell}".replace('"', "")
            for name, cell in zip(header, record, strict=True)
            if cell != "NA" and name.strip('"') not in passthrough_cols
        )
        for record in records
    ]


def test_fauna_release(spark, input_dir, tmp_path):
    fauna_release(spark, input_dir, str(tmp_path))
    assert read_exported_records(spark, tmp_path, "Liste") == EXPECTED_FAUNA_LIST
    assert read_exported_records(spark, tmp_path, "Region") == EXPECTED_FAUNA_REGIONS

    staging_dir = str(tmp_path / "staging")
    rebuilt_dir = tmp_path / "rebuilt"
    quarantine_df = Dataset(spark, staging_dir).read("quarantine").drop("line_text")
    assert_rows(
        quarantine_df, [("taxref", "taxref/liste (été).csv", 11, "wrong_width", None)]
    )
    fauna_regional_statuses(spark, staging_dir, str(rebuilt_dir), as_written=True)
    assert read_exported_records(spark, rebuilt_dir, "Region") == [
        *EXPECTED_FAUNA_REGIONS[:4],
        "REGION=Bretagne|CD_REF=1",
        "REGION=Bretagne|CD_REF=3|PR=R1, R2|PR_det=d , e",
        *EXPECTED_FAUNA_REGIONS[6:],
    ]


def test_flora_release_restarts_after_failure(spark, input_dir, tmp_path, monkeypatch):
    original_write = european_csv.write

    def write_then_fail(df, sort_cols, path):
        original_write(df, sort_cols, path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patcher, pytest.raises(RuntimeError, match="stopped"):
        patcher.setattr(european_csv, "write", write_then_fail)
        flora_release(spark, input_dir, str(tmp_path))
    assert Dataset(spark, str(tmp_path)).names() == ["Liste", "Region"]

    records_df = flora_release(spark, input_dir, str(tmp_path))
    assert read_exported_records(spark, tmp_path, "Liste") == EXPECTED_FLORA_LIST
    assert read_exported_records(spark, tmp_path, "Region") == EXPECTED_FLORA_REGIONS
    assert records_df.count() == len(EXPECTED_FLORA_LIST + EXPECTED_FLORA_REGIONS)


def test_settings_replace_default_patches_with_custom_patch(spark, input_dir, tmp_path):
    settings_path = tmp_path / "release.toml"
    output_dir = tmp_path / "fauna"
    settings_path.write_text(
        'routes = [{patch = "breton", scope = "birds", regions = ["Bretagne"]}]\n'
        'files.breton = {pattern = "new_birds/*.csv", delimiter = ","}\n'
    )
    path_args = ["--input", input_dir, "--output", str(output_dir)]
    main(["run", "fauna_release", *path_args, "--settings", str(settings_path)])
    assert read_exported_records(spark, output_dir, "Region")[:5] == [
        "REGION=Auvergne|CD_REF=3|LRR=CR",
        "REGION=Auvergne|CD_REF=5|LRR=EN",
        "REGION=Auvergne|CD_REF=6|LRR=DD",
        "REGION=Bretagne|CD_REF=1|LRR_P=VU",
        "REGION=Bretagne|CD_REF=3|PR=R1, R2|PR_det=d , e|LRR=VU",
    ]
