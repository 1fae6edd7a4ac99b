SELECT cd_nom, groupe FROM {{grouped_names}}
