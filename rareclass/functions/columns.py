"""Column roles of the ticket sales tables."""

KEY = "ticket_id"
LABEL = "fraud"

# The 17 categorical features, in the column order of the sales tables.
CATEGORICAL = [
    "origine", "destination", "voiture", "duplex", "place", "classe_voiture",
    "lib_article", "lib_canal_dist", "type_point_vente", "lib_canal_av",
    "lib_motif_av", "lib_nature_av", "cd_poste_av", "lib_transporteur",
    "list_type_paiement", "date_prestation_bin", "date_naissance_bin",
]

# The 4 numeric features, in column order.
NUMERIC = ["prix", "montant_av", "delai_achat_jours", "nb_voyageurs"]

# Columns carried along without being features.
PASSTHROUGH = ["sold_at", "loaded_at", "account_id"]

# Feature vector layout: categoricals first, then numerics.
FEATURES = CATEGORICAL + NUMERIC

# Every column of the labelled sales table, in order.
TICKET_COLUMNS = [KEY, "sold_at", "loaded_at", "account_id"] + CATEGORICAL + NUMERIC + [LABEL]
