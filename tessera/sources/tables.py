"""Declared schemas of the source tables and a reader that enforces them.

Sources are read with the schema declared here rather than an inferred one,
so a renamed or retyped column fails at the scan instead of deep inside a
job, and Parquet column pruning and filter pushdown apply from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 24 compressor sensor columns, in their documented order.
COMPRESSOR_SENSORS = [
    "pressao_saida", "pressao_saida_max", "pressao_saida_min", "pressao_saida_med",
    "pressao_interna", "pressao_interna_max", "pressao_interna_min", "pressao_interna_med",
    "temp_descarga", "temp_descarga_max", "temp_descarga_min", "temp_descarga_med",
    "corrente", "corrente_max", "corrente_min", "corrente_med",
    "vazao_min", "vazao_max", "vazao_med", "vazao_medida", "vazao_max_medida", "vazao_min_medida",
    "potencia_med", "potencia_max",
]

# The 11 compressor hour meters, in their documented order.
COMPRESSOR_METERS = [
    "horas_total_operacao", "horas_carga", "horas_tubo_nylon", "horas_termostatica",
    "horas_reaperto_eletrica", "horas_limpeza", "horas_manutencao_ftr_ar",
    "horas_manutencao_ftr_oleo", "horas_manutencao_separador",
    "horas_manutencao_graxa_motor", "horas_manutencao_oleo",
]

FAILURE_SENSORS = [f"sensor_{i:02d}" for i in range(1, 21)]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    "envios_brutos": _schema(
        ("ID_Transacao", S), ("ID_Cliente", S), ("Data_Envio", S),
        ("Valor_Frete_USD", S), ("Status_Entrega", S), ("linha_origem", L),
    ),
    "clientes_crm": _schema(
        ("cliente_id", L), ("nome_completo", S), ("documento_cpf_cnpj", S),
        ("regiao_estado", S), ("categoria_conta", S),
    ),
    "oltp_clientes": _schema(("cliente_id", L), ("nome", S), ("cidade", S), ("estado", S)),
    "oltp_produtos": _schema(
        ("produto_id", L), ("nome_produto", S), ("categoria", S),
        ("preco_unitario", T.DecimalType(10, 2)),
    ),
    "oltp_pedidos": _schema(("pedido_id", L), ("cliente_id", L), ("data_pedido", T.DateType())),
    "oltp_itens_pedido": _schema(
        ("item_id", L), ("pedido_id", L), ("produto_id", L), ("quantidade", I),
        ("valor_pago", T.DecimalType(10, 2)),
    ),
    "leituras_compressor": _schema(
        ("reading_id", L), ("device_id", L), ("ts", T.TimestampType()),
        ("recebido_em", T.TimestampType()), ("status_operacao", I),
        ("contagem_falhas_criticas", I), ("contagem_falhas_nao_criticas", I),
        *[(c, D) for c in COMPRESSOR_SENSORS],
        *[(c, D) for c in COMPRESSOR_METERS],
        ("falha_7dias", I),
    ),
    "credito_clientes": _schema(
        ("id", L), ("RendaMensal", D), ("ScoreCredito", I), ("EmprestimosAtivos", I),
        ("Inadimplente", I),
    ),
    "falhas_equipamento": _schema(("id", L), *[(c, D) for c in FAILURE_SENSORS], ("falha", I)),
    "vendas_mensais": _schema(("serie_id", L), ("Data", T.DateType()), ("Vendas", D)),
    "quadros_camera": _schema(
        ("frame_id", L), ("camera_id", L), ("capturado_em", T.TimestampType()),
        ("height", I), ("width", I), ("data", T.BinaryType()),
    ),
    "registros_brutos": _schema(("id", L), ("idade", S), ("renda", S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    Columns are selected by name in declared order, so the scan reads only
    what the schema lists and later projections prune further.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df
