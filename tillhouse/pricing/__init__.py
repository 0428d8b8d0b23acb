"""Price and revenue impact of stock-based dynamic pricing and of alternative pricing rules."""
