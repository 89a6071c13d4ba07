SELECT bin, bin_lo, bin_hi, n FROM histograms WHERE scope = 'all'
