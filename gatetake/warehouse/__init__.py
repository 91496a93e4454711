"""The star schema: three dimension tables and five fact tables.

Table and column names follow the club's French terminology: billetterie (ticketing), buvette (concessions),
boutique (shop), commandes (delivery charges) and paiements (payments).
"""
