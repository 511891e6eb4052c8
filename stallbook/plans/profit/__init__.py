"""Three profit and loss (P&L) models, and the costs and commission rates they use."""
