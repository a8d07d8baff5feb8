"""Schemas for the library's input and output tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()
BYTES = BinaryType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Raw column name -> report header name. All eleven are required.
REPORT_TITLES = {
    "raw_updated": "Fecha Actualización",
    "raw_company": "Empresa",
    "raw_warehouse": "Almacén",
    "raw_location": "Ubicación",
    "raw_code": "Código",
    "raw_qty": "Cantidad",
    "raw_kg": "Presentación",
    "raw_lot": "Lote",
    "raw_expiry": "Fecha Caducidad",
    "raw_made": "Fecha Fabricación",
    "raw_product": "Producto",
}
RAW_COLUMNS = list(REPORT_TITLES)

# Cleaned column name -> display label.
DISPLAY_LABELS = {
    "fecha_corte": "FECHA CORTE",
    "cliente": "CLIENTE",
    "almacen": "ALMACÉN",
    "estado_producto": "ESTADO PRODUCTO",
    "camara": "CÁMARA",
    "rack": "RACK",
    "nivel": "NIVEL",
    "posicion": "POSICIÓN",
    "codigo": "CÓDIGO",
    "cantidad_cajas": "CANTIDAD CAJAS",
    "toneladas": "TONELADAS",
    "lote": "LOTE",
    "fecha_fabricacion": "FECHA FABRICACIÓN",
    "fecha_caducidad": "FECHA CADUCIDAD",
    "producto": "PRODUCTO",
    "presentacion": "PRESENTACIÓN",
    "tipo_produccion": "TIPO PRODUCCIÓN",
}

INBOX_SCHEMA = schema(file_path=TEXT, modified_at=LOCAL_TIME, content=BYTES)
REPORT_FILES_SCHEMA = schema(
    source_file=TEXT, arrived_at=LOCAL_TIME, header=ArrayType(TEXT), read_error=TEXT
)
REPORT_ROWS_SCHEMA = schema(
    source_file=TEXT, sheet_row=LONG, **dict.fromkeys(RAW_COLUMNS, TEXT)
)
CORRECTED_ROWS_SCHEMA = schema(REPORT_ROWS_SCHEMA, saved_at=LOCAL_TIME)

INVENTORY_SCHEMA = schema(
    fecha_corte=DATE,
    cliente=TEXT,
    almacen=TEXT,
    estado_producto=TEXT,
    camara=TEXT,
    rack=LONG,
    nivel=LONG,
    posicion=LONG,
    codigo=TEXT,
    cantidad_cajas=LONG,
    toneladas=DOUBLE,
    lote=TEXT,
    fecha_fabricacion=DATE,
    fecha_caducidad=DATE,
    producto=TEXT,
    presentacion=TEXT,
    tipo_produccion=TEXT,
)
FACT_SCHEMA = schema(
    INVENTORY_SCHEMA,
    fecha_key=TEXT,
    cliente_key=TEXT,
    producto_key=TEXT,
    ubicacion_key=TEXT,
    almacen_grupo=TEXT,
    tipo_ubicacion=TEXT,
    pallets=LONG,
    source_file=TEXT,
    source_row_num=LONG,
    snapshot_row_id=TEXT,
)

CAPACITY_SCHEMA = schema(
    camara=TEXT,
    racks=INT,
    niveles=INT,
    posiciones=INT,
    camara_orden=INT,
    es_operativa=INT,
    es_estructural=INT,
)

LEDGER_SCHEMA = schema(
    archivo_original=TEXT,
    fecha_archivo=TEXT,
    fecha_procesamiento=TEXT,
    estado=TEXT,
    archivo_excel_salida=TEXT,
    archivo_csv_salida=TEXT,
    observacion=TEXT,
)
LEDGER_FILES_SCHEMA = schema(ledger_file=TEXT, content=BYTES)
DESKTOP_FILES_SCHEMA = schema(file_path=TEXT, content=BYTES)
