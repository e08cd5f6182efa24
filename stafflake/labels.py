"""Portuguese labels used by the HR sources and the published gold table."""

# Event types as spelled in the feed, in the sort order for events on the same date.
HIRE = "Admissão"
PROMOTION = "Promoção"
TRANSFER = "Transferência"
TERMINATION = "Desligamento"
EVENT_TYPES = (HIRE, PROMOTION, TRANSFER, TERMINATION)

# The detail fields that each event type is expected to populate.
EXPECTED_DETAILS = {
    HIRE: ("cargo", "area"),
    PROMOTION: ("cargo_anterior", "novo_cargo", "area"),
    TRANSFER: ("area_anterior", "nova_area", "cargo"),
    TERMINATION: ("motivo",),
}

# Default values for a missing role, department or termination reason.
UNKNOWN_ROLE = "Não Informado"
UNKNOWN_DEPARTMENT = "Não Informada"
UNKNOWN_REASON = "Não Informado"
POSITION_DEFAULTS = {"cargo": UNKNOWN_ROLE, "area": UNKNOWN_DEPARTMENT}

# Values of status_colaborador.
ACTIVE = "Ativo"
TERMINATED = "Desligado"

# Values of risco_saida.
HIGH_RISK = "Alto"
MEDIUM_RISK = "Médio"
LOW_RISK = "Baixo"
NO_RISK = "N/A (Desligado)"

# Table names in the lake and in the catalog.
EMPLOYEES_TABLE = "colaboradores"
MOVEMENTS_TABLE = "movimentacoes"
GOLD = "gold"
EMPLOYEE_FACT = "fato_colaborador"
FACT_TABLE = f"{GOLD}.{EMPLOYEE_FACT}"
