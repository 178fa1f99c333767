"""Column layout of the monthly customer snapshot panel.

The panel is an entity x month x product grid: one row per customer and
snapshot date, a profile of numeric and coded columns, and one ownership flag
per catalog product.  Every operator takes its column names from a
:class:`PanelSpec`, whose default instance describes the retail-bank extract.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 24 product flag columns, in catalog order (position = item_idx).
PRODUCTS = (
    "ind_ahor_fin_ult1",
    "ind_aval_fin_ult1",
    "ind_cco_fin_ult1",
    "ind_cder_fin_ult1",
    "ind_cno_fin_ult1",
    "ind_ctju_fin_ult1",
    "ind_ctma_fin_ult1",
    "ind_ctop_fin_ult1",
    "ind_ctpp_fin_ult1",
    "ind_deco_fin_ult1",
    "ind_deme_fin_ult1",
    "ind_dela_fin_ult1",
    "ind_ecue_fin_ult1",
    "ind_fond_fin_ult1",
    "ind_hip_fin_ult1",
    "ind_plan_fin_ult1",
    "ind_pres_fin_ult1",
    "ind_reca_fin_ult1",
    "ind_tjcr_fin_ult1",
    "ind_valo_fin_ult1",
    "ind_viv_fin_ult1",
    "ind_nomina_ult1",
    "ind_nom_pens_ult1",
    "ind_recibo_ult1",
)

# Profile columns read as numbers (doubles, null when missing).
NUMERIC = ("age", "ind_nuevo", "antiguedad", "indrel", "tipodom", "ind_actividad_cliente", "renta")

# Profile columns kept as text codes.
CATEGORICAL = (
    "ind_empleado",
    "pais_residencia",
    "sexo",
    "indrel_1mes",
    "tiprel_1mes",
    "indresi",
    "indext",
    "canal_entrada",
    "indfall",
    "cod_prov",
    "nomprov",
    "segmento",
)

# Columns that are profiled but never used as model features.
EXTRA_DATES = ("fecha_alta", "ult_fec_cli_1t")
EXTRA_TEXT = ("conyuemp",)

# The 48 data columns of the raw extract, in file order.
RAW_COLUMNS = (
    "fecha_dato",
    "ncodpers",
    "ind_empleado",
    "pais_residencia",
    "sexo",
    "age",
    "fecha_alta",
    "ind_nuevo",
    "antiguedad",
    "indrel",
    "ult_fec_cli_1t",
    "indrel_1mes",
    "tiprel_1mes",
    "indresi",
    "indext",
    "conyuemp",
    "canal_entrada",
    "indfall",
    "tipodom",
    "cod_prov",
    "nomprov",
    "ind_actividad_cliente",
    "renta",
    "segmento",
) + PRODUCTS

# Codes that some months write with a trailing ".0" (28.0 for 28).
POINT_ZERO_CODES = ("cod_prov", "indrel_1mes")

# Text tokens that mean "missing" in the raw extract (after trimming).
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")


@dataclass(frozen=True)
class PanelSpec:
    """Names and rules of one entity x month x item panel."""

    entity: str = "ncodpers"
    date: str = "fecha_dato"
    order: str = "line_no"
    items: tuple[str, ...] = PRODUCTS
    numeric: tuple[str, ...] = NUMERIC
    categorical: tuple[str, ...] = CATEGORICAL
    extra_dates: tuple[str, ...] = EXTRA_DATES
    extra_text: tuple[str, ...] = EXTRA_TEXT
    raw_columns: tuple[str, ...] = RAW_COLUMNS
    point_zero_codes: tuple[str, ...] = POINT_ZERO_CODES
    null_tokens: tuple[str, ...] = NULL_TOKENS
    validation_period: str = "2016-04-01"
    top_k: int = 7
    # Feature ranges: values outside become missing before modelling.
    age_range: tuple[float, float] = (18.0, 100.0)

    @property
    def panel_columns(self) -> tuple[str, ...]:
        """The 45 columns of the de-duplicated panel, in output order."""
        return (self.entity, self.date) + self.numeric + self.categorical + self.items

    @property
    def profile_columns(self) -> tuple[str, ...]:
        """Panel columns plus the profiled-only dates and text."""
        return self.panel_columns + self.extra_dates + self.extra_text

    @property
    def n_items(self) -> int:
        return len(self.items)


DEFAULT_SPEC = PanelSpec()
