"""Names and types of the customer features used by the churn models."""

# All features of the modelling table, in column order.
FEATURES = (
    "age",
    "tranche_age",
    "anciennete_client_annees",
    "salaire",
    "has_salaire",
    "est_tunisien",
    "est_resident",
    "situation_familiale",
    "type_client",
    "segment",
    "dossier_complet",
    "score_kyc",
    "kyc_risque_eleve",
    "jours_depuis_revue",
    "jours_avant_prochaine_revue",
    "revue_en_retard",
    "a_historique_revue",
    "nb_comptes",
)
NUMERIC_FEATURES = (
    "age",
    "anciennete_client_annees",
    "salaire",
    "jours_depuis_revue",
    "jours_avant_prochaine_revue",
    "nb_comptes",
)
# Excluded from the models: days since the last review is collinear with days until the next one.
REDUNDANT_FEATURES = ("jours_depuis_revue",)

MODEL_FEATURES = tuple(name for name in FEATURES if name not in REDUNDANT_FEATURES)
MODEL_NUMBERS = tuple(name for name in MODEL_FEATURES if name in NUMERIC_FEATURES)
MODEL_CATEGORIES = tuple(
    name for name in MODEL_FEATURES if name not in NUMERIC_FEATURES
)

# Codes used in the export for the bank's home country and high-risk KYC scores.
HOME_COUNTRY = "TN"
HIGH_RISK_KYC = ("H1", "H2", "H3")
