"""Declared schemas of the election tables.

Reading with a declared schema keeps the jobs independent of file-level
schema inference and lets streaming sources start without sampling data.
Timestamps are wall-clock times without zone (``timestamp_ntz``).
"""

from pyspark.sql import types as T

UF = T.StructType([
    T.StructField("uf", T.StringType()),
    T.StructField("nome", T.StringType()),
])

PARAMETRO_ELEICAO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("descricao", T.StringType()),
    T.StructField("datainicioeleicao", T.TimestampNTZType()),
    T.StructField("datafimeleicao", T.TimestampNTZType()),
])

CHAPA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("nome", T.StringType()),
    T.StructField("diretorio", T.IntegerType()),
    T.StructField("numero", T.IntegerType()),
    T.StructField("participantes", T.StringType()),
])

ELEITOR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("infoeleitor", T.StringType()),
    T.StructField("temimpedimento", T.BooleanType()),
    T.StructField("votou", T.BooleanType()),
])

VOTO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("infoeleitor", T.StringType()),
    T.StructField("datavoto", T.TimestampNTZType()),
])

VOTOAPURADO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("eleicao", T.IntegerType()),
    T.StructField("voto", T.StringType()),
    T.StructField("infoeleitor", T.StringType()),
])

VOTOAPURADOPORCHAPA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("idchapa", T.LongType()),
    T.StructField("idvoto", T.LongType()),
])

INSCRICAO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("nome", T.StringType()),
    T.StructField("regional", T.StringType()),
    T.StructField("criado_em", T.TimestampNTZType()),
])

INSCRITO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("inscricaoid", T.LongType()),
    T.StructField("nome", T.StringType()),
    T.StructField("cargo_nome", T.StringType()),
    T.StructField("cargo_ordem", T.IntegerType()),
    T.StructField("documentos", T.StringType()),
])

CONFERIR = T.StructType([
    T.StructField("codigo", T.IntegerType()),
    T.StructField("nome_da_chapa", T.StringType()),
    T.StructField("ordem", T.IntegerType()),
    T.StructField("nome_do_candidato", T.StringType()),
    T.StructField("cargo", T.StringType()),
])

APURACAO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("idcedula", T.LongType()),
    T.StructField("dataapuracao", T.TimestampNTZType()),
])

RECONTAGEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("idchapa", T.LongType()),
    T.StructField("idvoto", T.LongType()),
])

# Table name -> declared schema, for every input table of the election.
TABLES = {
    "uf": UF,
    "parametro_eleicao": PARAMETRO_ELEICAO,
    "chapa": CHAPA,
    "eleitor": ELEITOR,
    "voto": VOTO,
    "votoapurado": VOTOAPURADO,
    "votoapuradoporchapa": VOTOAPURADOPORCHAPA,
    "inscricao": INSCRICAO,
    "inscrito": INSCRITO,
    "conferir": CONFERIR,
    "apuracao": APURACAO,
    "recontagem": RECONTAGEM,
    "chapa_anterior": CHAPA,
    "conferir_inscrito": CONFERIR,
}
