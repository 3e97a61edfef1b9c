SELECT * FROM build_variety_bridge WHERE variety = 'Cabernet Sauvignon'
